"""Approximate analytics using sketches and sampling, with documented error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.reports import join_dimensions
from tillstar.functions.calendar import year_and_month
from tillstar.functions.money import sale_count, sum_columns
from tillstar.operators.joins import Lookup, look_up
from tillstar.operators.ordering import running_totals
from tillstar.schema import PRODUCTS, RETAILERS, Star
from tillstar.scratch import materialize

CHANNEL_MONTH_KEYS = ("channel", "year", "month")


def build_assortment_sketches(star: Star, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of the products and product-outlet pairs sold per channel and month.

    A sketch has at most ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    """
    sales_df = join_dimensions(star, RETAILERS).dropna(
        subset=["product_id", "sale_date"]
    )
    return sales_df.groupBy("channel", *year_and_month()).agg(
        sale_count(),
        F.hll_sketch_agg("product_id", precision).alias("products"),
        F.hll_sketch_agg(F.xxhash64("product_id", "retailer_id"), precision).alias(
            "listings"
        ),
    )


def estimate_assortment_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct products and product-outlet pairs per channel, by month and by year (``month`` is null)."""
    return sketches_df.groupingSets(
        [CHANNEL_MONTH_KEYS, ("channel", "year")], *CHANNEL_MONTH_KEYS
    ).agg(
        *sum_columns("sale_count"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("product_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("listing_estimate"),
    )


def price_quantiles(
    star: Star,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate price quantiles per category and year.

    Each estimate is an observed price with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        join_dimensions(star, PRODUCTS)
        .dropna(subset="sale_date")
        .groupBy("category", F.year("sale_date").alias("year"))
        .agg(
            sale_count(),
            F.percentile_approx(
                F.col("price").cast("double"), probabilities, accuracy
            ).alias("prices"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "prices")).alias(
                "percent", "price_estimate"
            ),
        )
        .select("category", "year", "percent", "sale_count", "price_estimate")
    )


def stratified_sample(
    star: Star, downsample_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(count / downsample_factor)`` sales per channel and month, with a sampling ``weight``.

    Each sale's id is hashed with the seed to a random key between 0 and 1, and the lowest keys are selected.
    Only candidates below a threshold are sorted, as in Meng, "Scalable Simple Random Sampling and Stratified
    Sampling" (2013). The probability that the threshold excludes a row belonging in the sample is below 1e-30.
    """
    sales_df = join_dimensions(star, RETAILERS).dropna(subset="sale_date")
    sales_df = sales_df.select(
        "sale_id", "channel", *year_and_month(), "quantity", "price"
    )
    strata_df = materialize(
        sales_df.groupBy(*CHANNEL_MONTH_KEYS).agg(
            sale_count(), F.ceil(F.count("*") / downsample_factor).alias("draws")
        )
    )
    candidates_df = (
        look_up(
            sales_df,
            Lookup(strata_df, CHANNEL_MONTH_KEYS, nulls_match=True),
            spread_by="sale_id",
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "sale_id") / 2.0**64 + 0.5)
        .filter("lot * sale_count <= draws + 12 * sqrt(draws) + 144")
    )
    ranked_df = running_totals(
        candidates_df, CHANNEL_MONTH_KEYS, ["lot", "sale_id"], place=F.lit(1)
    )
    return ranked_df.filter("place <= draws").select(
        *sales_df.columns, F.expr("sale_count / draws AS weight")
    )
