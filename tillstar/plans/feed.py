"""Jobs that read, clean and validate a feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import parsing
from tillstar.operators import cleaning
from tillstar.plans.base import job
from tillstar.schema import FEED_FIELDS, ID_FIELDS
from tillstar.scratch import scratch_path
from tillstar.sources.csv_feed import read_delivery
from tillstar.sources.line_archive import archived_file_id, restore_files
from tillstar.sources.tables import read_feed, read_line_archive, save_table

log = logging.getLogger(__name__)


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines to CSV files and return their directory path."""
    path = scratch_path(spark, "csv")
    restore_files(read_line_archive(spark, data_dir), path)
    return path


def _quarantine_rows(df: DataFrame, description: str) -> DataFrame:
    """Write rows to a quarantine table, log the row count and path, and return the saved table."""
    path = scratch_path(df.sparkSession, "quarantine")
    quarantined = save_table(df, path)
    if count := quarantined.count():
        log.warning("set aside %d %s in %s", count, description, path)
    return quarantined


@job
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV records as strings, quarantining rejected files and malformed records."""
    delivery = read_delivery(spark, restore_csv_folder(spark, data_dir))
    _quarantine_rows(delivery.unreadable(), "refused files and malformed records")
    return delivery.feed().select(archived_file_id(), *FEED_FIELDS)


@job
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift, record count and malformed records per delivered file, for review before loading."""
    audit = read_delivery(spark, restore_csv_folder(spark, data_dir)).audit()
    return audit.select(archived_file_id(), "*").drop("file")


@job
def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity, price and date of every feed row, and convert blank attributes to null."""
    return cleaning.clean_columns(read_feed(spark, data_dir)).select(
        "row_no", *FEED_FIELDS
    )


@job
def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw price string and its parsed price."""
    raw_prices = read_feed(spark, data_dir).selectExpr("row_no", "price AS price_text")
    return raw_prices.withColumn("price", parsing.parse_price(F.col("price_text")))


@job
def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string and its parsed date."""
    raw_dates = read_feed(spark, data_dir).selectExpr(
        "row_no", "sale_date AS date_text"
    )
    return raw_dates.withColumn("sale_date", parsing.parse_date(F.col("date_text")))


@job
def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's quantity and price to signed numbers, as downstream stages do for uncleaned rows."""
    feed = read_feed(spark, data_dir)
    return feed.withColumns(cleaning.typed_values(feed)).select(
        "row_no", "quantity", "price"
    )


@job
def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's optional attributes, with blanks converted to null."""
    attributes = (
        parsing.blank_to_null(F.col(name)).alias(name)
        for name in cleaning.OPTIONAL_FIELDS
    )
    return read_feed(spark, data_dir).select("row_no", *attributes)


@job
def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned rows, keeping the first occurrence and counting occurrences in ``copies``."""
    return cleaning.deduplicate_sales(
        cleaning.clean_columns(read_feed(spark, data_dir)), F.count("*").alias("copies")
    )


@job
def filter_valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of rows whose product and retailer ids are all digits. The sale id is not checked."""
    valid_rows = cleaning.filter_valid_ids(
        read_feed(spark, data_dir), ["product_id", "retailer_id"]
    )
    return valid_rows.select("row_no", *ID_FIELDS)


@job
def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated rows with valid ids, and quarantine rows with invalid ids."""
    cleaned = cleaning.clean_sales(read_feed(spark, data_dir))
    _quarantine_rows(cleaned.dropped, "rows with unusable ids")
    return cleaned.kept


@job
def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales that have a date and a positive quantity and price, and quarantine the rest."""
    validated = cleaning.validate_sales(
        cleaning.clean_sales(read_feed(spark, data_dir)).kept
    )
    _quarantine_rows(validated.dropped, "rows that fail validation")
    return validated.kept


@job
def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rejected rows, each with its raw values and first rejection reason."""
    rejected = cleaning.rejected_rows(read_feed(spark, data_dir))
    return _quarantine_rows(rejected, "rejected rows").select(
        "row_no", "reason", *FEED_FIELDS
    )
