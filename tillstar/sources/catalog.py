"""Access warehouse tables through the Spark catalog, from the DataFrame API or SQL."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.operators.joins import union_all
from tillstar.schema import STAR_TABLES, Star, Table


def create_star_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its four tables if they do not exist. Existing data is left unchanged."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        {"database": database, "location": str(location)},
    )
    for table in STAR_TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet",
            {"name": f"{database}.{table.name}"},
        )


def insert_star(star: Star, database: str) -> None:
    """Append each DataFrame in ``star`` to its table in ``database``."""
    inserts = (
        partial(df.select(*table.columns).write.insertInto, f"{database}.{table.name}")
        for table, df in star.tables()
    )
    run_concurrently(star.facts.sparkSession, inserts)


@contextmanager
def temporary_views(star: Star) -> Iterator[str]:
    """Register the tables as temporary views, yield their unique name prefix, and drop the views on exit."""
    prefix = f"star_{uuid.uuid4().hex}_"
    for table, df in star.tables():
        df.createOrReplaceTempView(prefix + table.name)
    try:
        yield prefix
    finally:
        for table in STAR_TABLES:
            star.facts.sparkSession.catalog.dropTempView(prefix + table.name)


def read_catalog_star(spark: SparkSession, prefix: str = "") -> Star:
    """Read the four tables or views from the catalog. ``prefix`` may name a database, as in ``sales.``."""
    return Star.of(lambda table: spark.table(prefix + table.name))


def describe_columns(star: Star) -> DataFrame:
    """Return the position, type, row count and non-null count of each column in the tables' actual schemas."""

    def describe_table(table: Table, df: DataFrame) -> DataFrame:
        column_structs = (
            F.struct(
                F.lit(table.name),
                F.lit(name),
                F.lit(position),
                F.lit(data_type),
                F.count("*"),
                F.count(name),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(F.array(*column_structs).alias("columns")).select(
            F.inline("columns")
        )

    column_stats = union_all(describe_table(table, df) for table, df in star.tables())
    return column_stats.toDF(
        "table_name", "column_name", "position", "data_type", "row_count", "filled_rows"
    )
