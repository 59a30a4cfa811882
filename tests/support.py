"""Helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schema import CSV_HEADER, FEED_FIELDS, FEED_SCHEMA, STAR_TABLES, Star
from tillstar.sources.tables import LINE_SCHEMA, STAGED_NAMES

HEADER = ",".join(CSV_HEADER)
SCHEMAS = {
    "sales_feed": FEED_SCHEMA,
    "feed_lines": LINE_SCHEMA,
    **{table.name: table.schema for table in STAR_TABLES},
    **{STAGED_NAMES[table.name]: table.schema for table in STAR_TABLES},
}
# Force large-table query plans on small inputs: no broadcast joins, multiple partitions and file splits.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 4,
    "spark.sql.files.maxPartitionBytes": 16_384,
    "spark.sql.files.openCostInBytes": 0,
}
_DEFAULT_SALE = dict(
    zip(
        FEED_FIELDS, "1,10,Kettle,Acme,Kitchen,7,North,Online,,1,15,15-01-23".split(",")
    )
)


def data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def session_settings(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Dates, timestamps and decimals may be given as strings or plain numbers."""
    parsers = {
        DateType: day,
        TimestampNTZType: datetime.datetime.fromisoformat,
        DecimalType: Decimal,
    }

    def cast_value(value, field: StructField):
        parser = parsers.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    records = [
        {
            field.name: cast_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_feed_rows(*row_overrides: Mapping, first_row: int = 1) -> list[tuple]:
    """Build one feed row per mapping by overriding the fields of a default valid sale."""
    return [
        tuple(
            {
                "row_no": row_no,
                "received_at": "2023-01-16T08:00",
                **_DEFAULT_SALE,
                **overrides,
            }.values()
        )
        for row_no, overrides in enumerate(row_overrides, first_row)
    ]


def make_feed(
    spark: SparkSession, *row_overrides: Mapping, first_row: int = 1
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(
            make_feed_rows(*row_overrides, first_row=first_row), FEED_SCHEMA
        ),
        FEED_SCHEMA,
    )


def make_star(
    spark: SparkSession, products=(), retailers=(), dates=(), facts=()
) -> Star:
    """Build star schema tables from plain rows. A date dimension row may be given as an ISO date string."""
    dates = [make_date_row(row) if isinstance(row, str) else row for row in dates]
    tables = zip(STAR_TABLES, (products, retailers, dates, facts))
    return Star(
        *(
            spark.createDataFrame(to_arrow_table(rows, table.schema), table.schema)
            for table, rows in tables
        )
    )


def make_date_row(text: str) -> tuple:
    date = day(text)
    return (
        date,
        date.day,
        date.month,
        date.year,
        math.ceil(date.month / 3),
        f"{date:%A}",
        date.isocalendar().week,
    )


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to a directory as Parquet. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.pop(name, ()), schema), folder / f"{name}.parquet"
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def query(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, type(value).__name__, value) for value in floats_last]


def in_order(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return _to_tuples(rows if isinstance(rows, pa.Table) else rows.toArrow())


def rows_of(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(
        in_order(rows.select(list(columns)) if columns else rows), key=_sort_key
    )


def collect_sorted_values(rows: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls last."""
    return [value for (value,) in rows_of(rows, column)]


def assert_matches_sql(
    actual: pa.Table, sql: str, folder: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    expected = query(sql, folder)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    collect_rows = in_order if ordered else rows_of
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
