"""Jobs that build star schema tables from a feed and validate staged tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.functions.money import line_amount
from tillstar.operators import constraints
from tillstar.operators.cleaning import filter_valid_rows, valid_sales
from tillstar.operators.joins import Lookup, look_up, union_all
from tillstar.operators.ordering import number_rows
from tillstar.operators.star import (
    PRODUCT,
    RETAILER,
    Dimension,
    date_dimension,
    keyed_members,
    keyed_products_and_retailers,
    number_sales,
    resolve_dimension_keys,
    split_star,
    warehouse_dimensions,
)
from tillstar.plans.base import job, materialize_valid_sales
from tillstar.schema import DATES, DIMENSION_TABLES, FACTS, ID_FIELDS
from tillstar.scratch import scratch_path
from tillstar.sources.tables import (
    STAGED_NAMES,
    read_feed,
    read_staged_star,
    save_table,
)


def _save_dimensions(spark: SparkSession, *dimensions: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        spark,
        [
            partial(save_table, df, scratch_path(spark, "dimension"))
            for df in dimensions
        ],
    )


@job
def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid sales into a star schema keyed by source IDs, and count the dimension rows matching each fact."""
    star = split_star(materialize_valid_sales(spark, data_dir))
    products, retailers, _ = _save_dimensions(
        spark, star.products, star.retailers, star.dates
    )
    facts = look_up(
        star.facts,
        Lookup(
            products.groupBy("product_id").agg(F.count("*").alias("product_rows")),
            ["product_id"],
        ),
        Lookup(
            retailers.groupBy("retailer_id").agg(F.count("*").alias("retailer_rows")),
            ["retailer_id"],
        ),
        spread_by="row_no",
    )
    return facts.select("row_no", *FACTS.columns, "product_rows", "retailer_rows")


@job
def source_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products in the valid feed rows, with their source IDs."""
    return split_star(filter_valid_rows(read_feed(spark, data_dir))).products


@job
def source_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct retailers in the valid feed rows, with their source IDs."""
    return split_star(filter_valid_rows(read_feed(spark, data_dir))).retailers


@job
def source_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per valid sale, with its source IDs."""
    return split_star(valid_sales(read_feed(spark, data_dir))).facts


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    members = keyed_members(filter_valid_rows(read_feed(spark, data_dir)), dimension)
    dimension_df = members.select(dimension.key, *dimension.identity).toDF(
        dimension.key, *dimension.table.columns
    )
    return save_table(dimension_df, scratch_path(spark, dimension.table.name))


@job
def build_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's product dimension, with consecutive surrogate keys in order of first appearance."""
    return _build_dimension(spark, data_dir, PRODUCT)


@job
def build_retailer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's retailer dimension, with consecutive surrogate keys in order of first appearance."""
    return _build_dimension(spark, data_dir, RETAILER)


def build_feed_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the feed in ``data_dir``."""
    return date_dimension(filter_valid_rows(read_feed(spark, data_dir)))


@job
def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's date dimension: one row per sale date, with its calendar attributes."""
    return save_table(
        build_feed_date_dimension(spark, data_dir), scratch_path(spark, DATES.name)
    )


@job
def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day, month and year of each sale date."""
    return build_feed_date_dimension(spark, data_dir).select(
        "sale_date", "day", "month", "year"
    )


@job
def date_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar quarter of each sale date."""
    return build_feed_date_dimension(spark, data_dir).select("sale_date", "quarter")


@job
def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English weekday name of each sale date."""
    return build_feed_date_dimension(spark, data_dir).select("sale_date", "day_of_week")


@job
def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year and ISO week of each sale date."""
    return build_feed_date_dimension(spark, data_dir).select(
        "sale_date", "year", "week_of_year"
    )


@job
def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's three dimensions in the warehouse schema and return their union."""
    sales = materialize_valid_sales(spark, data_dir)
    saved_tables = zip(
        DIMENSION_TABLES,
        _save_dimensions(
            spark, *warehouse_dimensions(sales, *keyed_products_and_retailers(sales))
        ),
    )
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "*")
        for table, df in saved_tables
    )


@job
def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid sale a surrogate key, 1..N in feed order."""
    return number_rows(
        valid_sales(read_feed(spark, data_dir)).select("row_no", "sale_id"),
        "sale_key",
        ["row_no"],
    )


@job
def rekey_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid sale's surrogate keys to its source IDs, to trace warehouse rows back to the feed."""
    sales = number_sales(valid_sales(read_feed(spark, data_dir)))
    return resolve_dimension_keys(sales, *keyed_products_and_retailers(sales)).select(
        "sale_key",
        "row_no",
        *ID_FIELDS,
        PRODUCT.key,
        RETAILER.key,
        line_amount().alias("line_amount"),
    )


@job
def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and maximum-length violations per constraint in the staged tables."""
    return constraints.column_violations(read_staged_star(spark, data_dir)).replace(
        STAGED_NAMES, subset="table_name"
    )


@job
def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staged tables."""
    violations = constraints.primary_key_violations(read_staged_star(spark, data_dir))
    return violations.replace(STAGED_NAMES, subset="table_name")


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, retailer and date keys in the staged facts that are missing from the staged dimensions."""
    return constraints.foreign_key_violations(read_staged_star(spark, data_dir))
