"""Data quality checks for a raw feed: profiling, load reconciliation and error rates per sender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import year_and_month
from tillstar.functions.money import line_amount, safe_divide, sale_count, total_sales
from tillstar.functions.parsing import is_digits
from tillstar.operators.cleaning import (
    clean_columns,
    deduplicate_sales,
    faults,
    is_invalid,
    rejection_reason,
    filter_valid_rows,
)
from tillstar.operators.frequency import frequent_values
from tillstar.operators.joins import union_all
from tillstar.schema import FEED_FIELDS

# Price formats in order of precedence, each with an unanchored regex that detects it.
PRICE_FORMAT_PATTERNS = {"minus": "-", "comma": ",", "marked": "[^0-9. ]", "plain": ""}


def column_profile(feed: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Profile each field: null and empty counts, plus the distinct count, max length and mode of its other values."""
    counts = (
        feed.unpivot([], list(fields), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row with a null count per field, so every field appears even if the feed is empty.
    placeholders = feed.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("column_name")
    )
    value, count = F.col("value"), F.col("count")
    is_non_empty = value != ""
    profile = (
        union_all([counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), count)).alias("null_rows"),
            F.sum(F.when(~is_non_empty, count)).alias("empty_rows"),
            F.count_if(is_non_empty).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(is_non_empty, F.struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(F.when(is_non_empty, count)).alias("top_rows"),
        )
    )
    return profile.fillna(0)


def find_hot_keys(
    feed: DataFrame,
    fields: Sequence[str] = ("sale_id", "product_id", "retailer_id", "retailer_name"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of the rows, using single-pass, fixed-memory sketches.

    The sketch error is below 10% of ``min_share`` and the cutoff is 75% of ``min_share``,
    so no hot key is missed and no value below half of ``min_share`` is reported.
    """
    counts = frequent_values(
        feed, {name: F.col(name) for name in fields}, error=min_share / 10
    )
    total_rows = feed.agg(F.count("*")).scalar()
    return counts.dropna(subset="key_value").filter(
        F.col("row_estimate") >= total_rows * (0.75 * min_share)
    )


def load_reconciliation(feed: DataFrame) -> DataFrame:
    """Reconcile each day's received rows into duplicates, rejects by reason and valid sales, with control totals.

    Only first occurrences are validated. Duplicates are counted by subtraction, which avoids
    joining each row back to its first occurrence.
    """
    dated_feed = feed.withColumn("received_date", F.col("received_at").cast("date"))
    deduplicated = deduplicate_sales(
        clean_columns(dated_feed),
        F.min_by("received_date", "row_no").alias("received_date"),
    )
    reason = F.col("reason")
    outcome_totals = (
        deduplicated.withColumn("reason", rejection_reason())
        .groupBy("received_date")
        .agg(
            F.count("*").alias("first_copies"),
            *(F.count_if(reason == name).alias(name) for name in faults()),
            F.count_if(reason.isNull()).alias("valid_rows"),
            F.sum(F.when(reason.isNull(), F.col("quantity"))).alias("total_quantity"),
            F.sum(F.when(reason.isNull(), line_amount())).alias("total_sales"),
        )
    )
    raw_counts = dated_feed.groupBy("received_date").agg(F.count("*").alias("raw_rows"))
    return (
        raw_counts.join(outcome_totals, "received_date", "left")
        .fillna(0)
        .withColumn("first_copies", F.expr("raw_rows - first_copies"))
        .withColumnRenamed("first_copies", "duplicate_rows")
    )


def sender_quality(feed: DataFrame) -> DataFrame:
    """Count each outlet's rows, distinct rows and validation failures by rule. Invalid IDs are grouped under null."""
    row_counts = clean_columns(feed).groupBy(*FEED_FIELDS).count()
    failure_conditions = {**faults(), "faulty_rows": is_invalid()}
    sender_id = F.when(is_digits(F.col("retailer_id")), F.col("retailer_id"))
    metrics = row_counts.groupBy(sender_id.alias("retailer_id")).agg(
        F.sum("count").alias("raw_rows"),
        F.count("*").alias("distinct_rows"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    return metrics.withColumn(
        "fault_share", safe_divide("faulty_rows", "raw_rows")
    ).drop("faulty_rows")


def price_text_audit(feed: DataFrame) -> DataFrame:
    """Report loaded revenue by outlet and raw price format, since cleaning strips signs, commas and symbols."""
    # Encode the format as an integer so that deduplication still uses a hash aggregation.
    format_index = F.coalesce(
        *(
            F.when(F.col("price").rlike(pattern), index)
            for index, pattern in enumerate(PRICE_FORMAT_PATTERNS.values())
        )
    )
    valid_rows = filter_valid_rows(feed.withColumn("form_no", format_index))
    sales = deduplicate_sales(
        valid_rows, F.min_by("form_no", "row_no").alias("form_no")
    )
    price_format = F.lit(list(PRICE_FORMAT_PATTERNS))[F.col("form_no")]
    return sales.groupBy("retailer_id", price_format.alias("price_form")).agg(
        sale_count(), total_sales()
    )


def late_arrivals(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the delay in days from sale to first arrival, per sale month and channel.

    Percentiles are exact. They are computed from a histogram of whole days, which stays small for any month.
    """
    group_keys = ["year", "month", "channel"]
    sales = deduplicate_sales(
        filter_valid_rows(feed),
        F.min(F.col("received_at").cast("date")).alias("arrived"),
    )
    histogram = sales.groupBy(
        *year_and_month(), "channel", F.datediff("arrived", "sale_date").alias("delay")
    ).count()
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn(
            "so_far", F.sum("count").over(group_window.orderBy("delay"))
        )
        .withColumn("total", F.sum("count").over(group_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("sale_count"),
            F.sum(
                F.when(F.col("delay") > late_after_days, F.col("count")).otherwise(0)
            ).alias("late_count"),
            F.expr(
                "min(delay) FILTER (WHERE 100 * so_far >= 50 * total) AS median_delay"
            ),
            F.expr("min(delay) FILTER (WHERE 100 * so_far >= 95 * total) AS p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
