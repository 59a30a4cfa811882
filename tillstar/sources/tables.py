"""Read and write plain Parquet tables. Reads use explicit schemas to avoid schema inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.schema import DATES, FACTS, FEED_SCHEMA, PRODUCTS, RETAILERS, Star, Table

# Staging table names for a star schema awaiting validation and publication.
STAGED_NAMES = {
    PRODUCTS.name: "staged_products",
    RETAILERS.name: "staged_retailers",
    DATES.name: "staged_dates",
    FACTS.name: "staged_facts",
}

LINE_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("line_no", "long")
    .add("line_text", "string")
)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed: twelve string columns plus each row's position and arrival time."""
    return _read(spark, data_dir, "sales_feed", FEED_SCHEMA)


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line."""
    return _read(spark, data_dir, "feed_lines", LINE_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single warehouse table."""
    return _read(spark, data_dir, table.name, table.schema)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the four warehouse tables."""
    return Star.of(lambda table: read_table(spark, data_dir, table))


def read_staged_star(spark: SparkSession, data_dir: str) -> Star:
    """Read a staged star schema whose constraints have not been validated yet."""
    return Star.of(
        lambda table: _read(spark, data_dir, STAGED_NAMES[table.name], table.schema)
    )


def write_table(
    rows: DataFrame,
    path: str,
    split_by: Sequence[str] = (),
    skip_shuffle: Column | None = None,
) -> None:
    """Write Parquet partitioned by ``split_by``. The path must not already exist.

    Rebalancing sends each small partition to one task and splits large ones across many. Rows matching
    ``skip_shuffle`` bypass the rebalance and are written by the task that reads them.
    """
    if skip_shuffle is not None:
        bypasses_shuffle = skip_shuffle.eqNullSafe(True)
        rows = rows.filter(bypasses_shuffle).union(
            rows.filter(~bypasses_shuffle).hint("rebalance", *split_by)
        )
    elif split_by:
        rows = rows.hint("rebalance", *split_by)
    rows.write.partitionBy(*split_by).parquet(path)


def save_table(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write the rows with :func:`write_table` and return a DataFrame that reads them back."""
    write_table(rows, path, split_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
