"""Data quality checks for loaded sales: price outliers and outlet reporting gaps."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sale_count
from tillstar.operators.joins import Lookup, look_up
from tillstar.operators.ordering import running_totals
from tillstar.scratch import materialize


def price_outliers(
    facts: DataFrame, factor: float = 10, min_sales: int = 5
) -> DataFrame:
    """Find sales priced at least ``factor`` times above or below their product's exact median price.

    Medians are computed only where the max/min price ratio reaches ``factor``, as no other product can have outliers.
    """
    threshold = F.lit(Decimal(str(factor)))
    priced_sales = facts.filter("product_id IS NOT NULL AND price > 0").select(
        "sale_id", "product_id", "price"
    )
    price_stats = priced_sales.groupBy("product_id").agg(
        sale_count(), (F.max("price") >= F.min("price") * threshold).alias("wide")
    )
    candidates = materialize(
        price_stats.filter(F.col("wide") & (F.col("sale_count") >= min_sales)).drop(
            "wide"
        )
    )

    histogram = (
        priced_sales.groupBy("product_id", "price")
        .count()
        .join(candidates, "product_id")
    )
    medians = materialize(
        running_totals(histogram, ["product_id"], ["price"], so_far=F.col("count"))
        .filter("2 * so_far >= sale_count AND 2 * (so_far - count) < sale_count")
        .select("product_id", F.col("price").alias("median_price"))
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price >= median * threshold, "high").when(
        price * threshold <= median, "low"
    )
    with_medians = look_up(
        priced_sales, Lookup(medians, ["product_id"]), spread_by="sale_id"
    )
    return with_medians.select(
        *priced_sales.columns, median, direction.alias("direction")
    ).dropna(subset="direction")


def reporting_gaps(facts: DataFrame, min_days: int = 28) -> DataFrame:
    """Find gaps of at least ``min_days`` without sales between an outlet's consecutive trading days."""
    previous_day = F.lag("sale_date").over(
        Window.partitionBy("retailer_id").orderBy("sale_date")
    )
    trading_days = facts.select("retailer_id", "sale_date").dropna().distinct()
    return (
        trading_days.select(
            "retailer_id",
            F.date_add(previous_day, 1).alias("gap_start"),
            F.date_sub("sale_date", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") >= min_days)
    )
