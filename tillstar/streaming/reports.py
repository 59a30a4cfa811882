"""Incrementally update reports from a stream of sales.

Results are independent of micro-batch size and order. This rules out watermarks, which drop rows
based on the data that happened to be processed earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.analytics.reports import (
    RETAILER_CATEGORY_KEYS,
    RETAILER_CATEGORY_PRODUCT_KEYS,
    sales_by_retailer_category_product,
)
from tillstar.functions.money import line_amount, total_quantity, total_sales
from tillstar.operators.cleaning import clean_columns, is_invalid, filter_valid_rows
from tillstar.operators.joins import join_null_safe, union_all
from tillstar.operators.picking import max_rows_per_group, latest_per_key
from tillstar.schema import ARRIVAL_ORDER, Star
from tillstar.scratch import materialize
from tillstar.sources.store import Draft, Store
from tillstar.streaming.buckets import TouchedBuckets
from tillstar.streaming.sink import (
    add_to_totals,
    append_batch,
    deduplicate_stream,
    start_stream,
    sum_by_key,
)

MONTH_CHANNEL_SALES = "sales_by_month_channel"
DAILY_SALES = "daily_sales"
LATE_ROWS = "late_rows"
RETAILER_CATEGORY_SUBTOTALS = "shelf_subtotals"
TOP_PRODUCTS = "top_products"
SALE_VERSIONS = "sale_versions"
PRODUCT_SALES = "product_sales"
FEED_QUALITY = "feed_quality"

REPORTED_FIELDS = ("sale_date", "channel", "quantity", "price")


def keep_month_channel_sales(
    feed: DataFrame, store: Store, **trigger
) -> StreamingQuery:
    """Maintain revenue and quantity totals by month number and channel, directly from the raw feed."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        deltas = batch.groupBy(F.month("sale_date").alias("month"), "channel").agg(
            total_sales(), total_quantity()
        )
        draft.replace(
            MONTH_CHANNEL_SALES,
            add_to_totals(draft, MONTH_CHANNEL_SALES, deltas, ["month", "channel"]),
        )

    sales = deduplicate_stream(filter_valid_rows(feed), REPORTED_FIELDS)
    return start_stream(sales, store, MONTH_CHANNEL_SALES, process_batch, **trigger)


def keep_daily_sales(
    feed: DataFrame, store: Store, max_delay_days: int = 7, **trigger
) -> StreamingQuery:
    """Maintain daily totals by channel. Rows received over ``max_delay_days`` after the sale go to ``late_rows``."""
    group_keys = ["sale_date", "channel"]
    rows = filter_valid_rows(feed).withColumn(
        "late",
        F.datediff(F.col("received_at").cast("date"), "sale_date") > max_delay_days,
    )
    on_time = deduplicate_stream(rows.filter("NOT late"), REPORTED_FIELDS).withColumn(
        "late", F.lit(False)
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch, is_late = materialize(batch), F.col("late")
        deltas = batch.groupBy(*group_keys).agg(
            F.count_if(~is_late).alias("sale_count"),
            F.sum(F.when(is_late, 0).otherwise(line_amount())).alias("total_sales"),
            F.count_if(is_late).alias("late_rows"),
        )
        draft.replace(
            DAILY_SALES, add_to_totals(draft, DAILY_SALES, deltas, group_keys)
        )
        append_batch(draft, LATE_ROWS, batch.filter(is_late).drop("late"))

    return start_stream(
        union_all([rows.filter("late"), on_time]),
        store,
        DAILY_SALES,
        process_batch,
        **trigger,
    )


def maintain_top_products(
    facts: DataFrame, store: Store, dimensions: Star, **trigger
) -> StreamingQuery:
    """Maintain the top products by revenue per retailer and category, from streaming facts and static dimensions.

    All products in each retailer/category group affected by a batch are re-ranked, so a top product whose
    revenue drops through refunds can be overtaken by one that is not in the batch. Buckets
    with no affected groups are neither read nor written.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        deltas = materialize(
            sales_by_retailer_category_product(dimensions._replace(facts=batch))
        )
        buckets = TouchedBuckets(draft, deltas, RETAILER_CATEGORY_KEYS)
        buckets.append(
            RETAILER_CATEGORY_SUBTOTALS,
            deltas,
            condense=lambda rows: sum_by_key(rows, RETAILER_CATEGORY_PRODUCT_KEYS),
        )
        affected_keys = deltas.select(*RETAILER_CATEGORY_KEYS).distinct()
        candidates = join_null_safe(
            buckets.read(RETAILER_CATEGORY_SUBTOTALS, deltas.schema),
            affected_keys,
            RETAILER_CATEGORY_KEYS,
            "left_semi",
        )
        top_products = max_rows_per_group(
            sum_by_key(candidates, RETAILER_CATEGORY_PRODUCT_KEYS),
            RETAILER_CATEGORY_KEYS,
            "total_sales",
        )
        unchanged = join_null_safe(
            buckets.read(TOP_PRODUCTS, top_products.schema),
            affected_keys,
            RETAILER_CATEGORY_KEYS,
            "left_anti",
        )
        buckets.replace(TOP_PRODUCTS, unchanged.unionByName(top_products))

    return start_stream(facts, store, TOP_PRODUCTS, process_batch, **trigger)


def maintain_corrected_sales(
    feed: DataFrame, store: Store, **trigger
) -> StreamingQuery:
    """Maintain totals by product name, counting only the most recently received version of each sale.

    Each batch reads only the buckets containing its sale IDs and rewrites only the buckets of affected totals.
    """

    def to_deltas(versions: DataFrame, sign: int) -> DataFrame:
        signed = versions.withColumn("quantity", sign * F.col("quantity"))
        deltas = signed.select("product_name", F.lit(sign), "quantity", line_amount())
        return deltas.toDF(
            "product_name", "sale_count", "total_quantity", "total_sales"
        )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        incoming = materialize(latest_per_key(batch, ["sale_id"]))
        sale_buckets = TouchedBuckets(draft, incoming, ["sale_id"])
        versions = sale_buckets.read(SALE_VERSIONS, incoming.schema)
        existing = latest_per_key(
            versions.join(incoming, "sale_id", "left_semi"), ["sale_id"]
        )
        joined = incoming.join(
            existing.select("sale_id", F.struct("*").alias("old")), "sale_id", "left"
        )
        is_newer = F.struct(*ARRIVAL_ORDER) > F.struct(
            *(f"old.{name}" for name in ARRIVAL_ORDER)
        )
        upserts = materialize(joined.filter(F.col("old").isNull() | is_newer))

        deltas = to_deltas(upserts, +1).unionByName(
            to_deltas(upserts.filter("old IS NOT NULL").select("old.*"), -1)
        )
        product_buckets = TouchedBuckets(draft, deltas, ["product_name"])
        totals = sum_by_key(
            product_buckets.read(PRODUCT_SALES, deltas.schema).unionByName(deltas),
            ["product_name"],
        )
        product_buckets.replace(PRODUCT_SALES, totals.filter("sale_count > 0"))
        sale_buckets.append(
            SALE_VERSIONS,
            upserts.drop("old"),
            condense=lambda stored: latest_per_key(stored, ["sale_id"]),
        )

    rows = filter_valid_rows(feed).select(
        "sale_id", "product_name", "quantity", "price", *ARRIVAL_ORDER
    )
    return start_stream(rows, store, PRODUCT_SALES, process_batch, **trigger)


def monitor_feed_quality(
    feed: DataFrame,
    store: Store,
    window_days: int = 7,
    min_rows: int = 20,
    max_invalid_percent: int = 20,
    **trigger,
) -> StreamingQuery:
    """Count total and invalid rows per channel over sliding windows, and flag windows with a high invalid rate.

    Rows are pre-aggregated by day, so only the daily counts are exploded across windows.
    """
    exceeds_threshold = (
        F.col("faulty_rows") * 100 > F.col("raw_rows") * max_invalid_percent
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        deltas = (
            batch.groupBy("day", "channel")
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if("faulty").alias("faulty_rows"),
            )
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", window_days - 1), "day")),
            )
            .drop("day")
        )
        counts = add_to_totals(draft, FEED_QUALITY, deltas, ["window_start", "channel"])
        draft.replace(
            FEED_QUALITY,
            counts.withColumn(
                "alert", (F.col("raw_rows") >= min_rows) & exceeds_threshold
            ),
        )

    day = F.col("received_at").cast("date").alias("day")
    flagged_rows = clean_columns(feed).select(
        day, "channel", is_invalid().alias("faulty")
    )
    return start_stream(flagged_rows, store, FEED_QUALITY, process_batch, **trigger)
