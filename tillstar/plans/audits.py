"""Jobs that audit the feed and the loaded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.cleaning import OPTIONAL_FIELDS, valid_sales
from tillstar.plans.base import job
from tillstar.quality import conflicts, facts, feed
from tillstar.schema import FACTS
from tillstar.sources.tables import read_feed, read_table


@job
def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing count, distinct count, maximum length and most frequent value."""
    return feed.column_profile(read_feed(spark, data_dir))


@job
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids and retailer names that appear in at least 1% of the raw rows."""
    return feed.find_hot_keys(read_feed(spark, data_dir))


@job
def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed rows by arrival date, counting each as duplicate, rejected or loaded."""
    return feed.load_reconciliation(read_feed(spark, data_dir))


@job
def retailer_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and data quality errors for each source retailer."""
    return feed.sender_quality(read_feed(spark, data_dir))


@job
def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each retailer's revenue from prices whose sign, comma or currency symbol was stripped."""
    return feed.price_text_audit(read_feed(spark, data_dir))


@job
def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag by sale month and channel, to help determine when a month is complete."""
    return feed.late_arrivals(read_feed(spark, data_dir))


@job
def conflicting_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sale ids that would be loaded more than once because their rows differ."""
    return conflicts.conflicting_sale_ids(valid_sales(read_feed(spark, data_dir)))


@job
def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product and retailer ids with conflicting attributes in the feed."""
    return conflicts.dimension_conflicts(valid_sales(read_feed(spark, data_dir)))


@job
def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sale's attributes, imputing missing ones from other sales of the same product or retailer."""
    sales = valid_sales(read_feed(spark, data_dir)).select(
        "row_no", "product_id", "retailer_id", *OPTIONAL_FIELDS
    )
    return conflicts.fill_missing_attributes(sales)


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loaded sales priced a factor of ten above or below their product's median."""
    return facts.price_outliers(read_table(spark, data_dir, FACTS))


@job
def retailer_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of four weeks or more in which a retailer reported no sales."""
    return facts.reporting_gaps(read_table(spark, data_dir, FACTS))
