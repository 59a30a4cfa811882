"""Build SCD Type 2 product history and restate revenue under current categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_columns, total_sales
from tillstar.operators.joins import Lookup, look_up
from tillstar.operators.picking import latest_per_key
from tillstar.operators.star import PRODUCT
from tillstar.schema import ARRIVAL_ORDER
from tillstar.scratch import materialize


def product_history(valid_rows: DataFrame) -> DataFrame:
    """Return one row per product version, effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The most recently received row determines a product's attributes for each day. That leaves one row per product
    and day, so window partition size is bounded by the number of days regardless of sales volume.
    """
    product_states = valid_rows.select(
        "product_id",
        "sale_date",
        F.struct(*PRODUCT.attributes).alias("state"),
        *ARRIVAL_ORDER,
    )
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    return (
        latest_per_key(product_states, ["product_id", "sale_date"])
        .withColumn("previous", F.lag("state").over(product_window))
        .filter("NOT state <=> previous")
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version"),
            "state.*",
            F.col("sale_date").alias("valid_from"),
            F.lead("sale_date").over(product_window).alias("valid_to"),
        )
    )


def restate_category_sales(sales: DataFrame) -> DataFrame:
    """Aggregate yearly revenue by originally reported category and current product category."""
    subtotals = materialize(
        sales.withColumnRenamed("category", "reported_category")
        .groupBy("product_id", F.year("sale_date").alias("year"), "reported_category")
        .agg(total_sales(), F.max(F.struct("sale_date", "row_no")).alias("last_seen"))
    )
    current_categories = (
        subtotals.filter("reported_category IS NOT NULL")
        .groupBy("product_id")
        .agg(F.max_by("reported_category", "last_seen").alias("current_category"))
    )
    return (
        look_up(
            subtotals,
            Lookup(current_categories, ["product_id"], "left"),
            spread_by="reported_category",
        )
        .groupBy("year", "reported_category", "current_category")
        .agg(F.count("*").alias("product_count"), *sum_columns("total_sales"))
    )
