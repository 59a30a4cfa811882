"""Jobs that update stored tables incrementally, without a full reload.

Schedulers retry, so most of these jobs apply their last delivery twice to demonstrate idempotency.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics.reports import compare_best_sellers, join_dimensions
from tillstar.concurrency import run_concurrently
from tillstar.operators.cleaning import filter_valid_rows, valid_sales
from tillstar.operators.star import max_key
from tillstar.plans.base import clone_warehouse, job, new_store
from tillstar.plans.star import build_feed_date_dimension
from tillstar.schema import DATES, FACTS, PRODUCTS, RETAILERS
from tillstar.scratch import materialize, scratch_path, scratch_scope
from tillstar.sources.tables import read_feed, read_table, save_table
from tillstar.warehouse import history, loads, merges, publish, repairs, replay


def _split_feed_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows received before the cutoff and rows received at or after it."""
    feed = read_feed(spark, data_dir)
    before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    return feed.filter(before_cutoff), feed.filter(~before_cutoff)


@job
def insert_absent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing feed dates into a copy of the date dimension, and return it with the new rows flagged."""
    store = new_store(spark)
    existing_dates = read_table(spark, data_dir, DATES)
    incoming_dates = materialize(build_feed_date_dimension(spark, data_dir))
    for dates in (existing_dates, incoming_dates, incoming_dates):
        loads.insert_missing_dates(store, dates)
    existing_keys = existing_dates.select(DATES.key, F.lit(False).alias("inserted"))
    return (
        store.release()
        .table(DATES.name)
        .join(existing_keys, DATES.key, "left")
        .fillna(True)
    )


@job
def append_feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a copy of the warehouse, and return all facts with the new ones flagged."""
    store = clone_warehouse(spark, data_dir)
    max_existing_key = max_key(store.release().table(FACTS.name), FACTS.key)
    for _ in range(2):
        loads.append_feed(store, read_feed(spark, data_dir))
    return (
        store.release()
        .table(FACTS.name)
        .withColumn("appended", F.col(FACTS.key) > max_existing_key)
    )


@job
def upsert_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed by sale id in two deliveries, and return the current version of every sale."""
    store = new_store(spark)
    first, second = _split_feed_at_cutoff(spark, data_dir, "2024-12-01")
    for delivery in (first, second, second):
        merges.upsert_sales(store, filter_valid_rows(delivery))
    return store.release().table(merges.CURRENT_SALES).drop("received_at")


@job
def upsert_current_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert retailers received before 2024 and then the rest, and report how the second delivery affected each."""
    store = new_store(spark)
    first, second = _split_feed_at_cutoff(spark, data_dir, "2024-01-01")
    releases = [
        merges.upsert_retailers(store, filter_valid_rows(delivery))
        for delivery in (first, second, second)
    ]
    return merges.retailer_changes(releases[0], releases[-1])


@job
def reload_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition sales by month, merge those received from December 2024 onward, and report which months changed."""
    store = new_store(spark)
    first, second = _split_feed_at_cutoff(spark, data_dir, "2024-12-01")
    releases = [
        merges.reload_months(store, valid_sales(delivery))
        for delivery in (first, second, second)
    ]
    return merges.month_changes(releases[0], releases[-1])


@job
def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, replay bad dates with three day-first, four-digit-year formats, and return the recovered sales."""
    store = new_store(spark)
    replay.load_with_quarantine(store, read_feed(spark, data_dir))
    for _ in range(2):
        replay.replay_bad_dates(store, ["dd/mm/yyyy", "dd.mm.yyyy", "dd-mm-yyyy"])
    return replay.recovered_rows(store.release())


@job
def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, roll back the rows received in March 2024, and return the remaining facts."""
    store = new_store(spark)
    repairs.load_with_arrivals(store, read_feed(spark, data_dir), check=False)
    for _ in range(2):
        repairs.roll_back_delivery(store, "2024-03-01", "2024-04-01")
    return join_dimensions(store.release().star(), PRODUCTS, RETAILERS).select(
        "sale_id",
        "product_id",
        "retailer_id",
        "product_name",
        "retailer_name",
        "sale_date",
        "quantity",
        "price",
    )


@job
def merge_duplicate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate products and retailers in a copy of the warehouse, and return each fact's new and old keys."""
    store = clone_warehouse(spark, data_dir)
    old_facts = store.release().table(FACTS.name)
    old_keys = old_facts.selectExpr(
        FACTS.key, "product_id AS old_product_id", "retailer_id AS old_retailer_id"
    )
    return (
        repairs.merge_duplicate_dimensions(store)
        .table(FACTS.name)
        .join(old_keys, FACTS.key)
    )


@job
def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension with validity periods (SCD Type 2), preserving the history of renamed products."""
    versions = history.product_history(filter_valid_rows(read_feed(spark, data_dir)))
    return save_table(versions, scratch_path(spark, "product_history"))


@job
def restate_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how yearly revenue changes when restated under each product's current category."""
    return history.restate_category_sales(valid_sales(read_feed(spark, data_dir)))


@job
def compare_published_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed received before July 2024 and then the full feed, and compare their best sellers."""
    store = new_store(spark)
    earlier_feed, _ = _split_feed_at_cutoff(spark, data_dir, "2024-07-01")
    build_tasks = [
        partial(loads.star_of_feed, feed)
        for feed in (earlier_feed, read_feed(spark, data_dir))
    ]
    with scratch_scope():
        for star in run_concurrently(spark, build_tasks):
            publish.publish_star(store, star, check=False)
    return compare_best_sellers(
        *(store.release(version).star() for version in store.versions())
    )
