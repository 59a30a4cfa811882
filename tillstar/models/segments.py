"""Segment outlets by their category sales mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_columns
from tillstar.models.clustering import cluster_outlets
from tillstar.operators.joins import Lookup, look_up
from tillstar.schema import Star
from tillstar.scratch import materialize


def _category_share_profiles(star: Star) -> DataFrame:
    """Compute each category's ``share`` of each outlet's units, omitting categories the outlet doesn't sell."""
    units_df = (
        star.facts.filter("retailer_id IS NOT NULL AND quantity > 0")
        .groupBy("retailer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(star.products.dropna(subset="category"), "product_id")
        .groupBy("retailer_id", "category")
        .agg(*sum_columns("units"))
    )
    totals_df = units_df.groupBy("retailer_id").agg(
        F.sum("units").alias("total_quantity")
    )
    return units_df.join(totals_df, "retailer_id").withColumn(
        "share", F.expr("units / total_quantity")
    )


def retailer_segments(star: Star, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each outlet's k-means ``segment`` and the squared ``distance`` from its profile to the centroid.

    Each category is a separate feature. With fewer distinct profiles than ``num_segments``, some segments are empty.
    """
    profiles_df = materialize(_category_share_profiles(star))
    features_df = profiles_df.selectExpr(
        "retailer_id", "category AS item", "share AS value"
    )
    assignments_df = cluster_outlets(features_df, num_segments, passes=50, seed=seed)
    clustered_df = profiles_df.join(assignments_df, "retailer_id")

    # Both broadcast tables have only one row per segment.
    sizes_df = assignments_df.groupBy("segment").count()
    centroids_df = (
        clustered_df.groupBy("segment", "category")
        .agg(*sum_columns("share"))
        .join(F.broadcast(sizes_df), "segment")
    )
    centroids_df = materialize(
        centroids_df.selectExpr("segment", "category", "share / count AS mean")
    )
    squared_norms_df = centroids_df.groupBy("segment").agg(
        F.expr("sum(mean * mean) AS mean_length")
    )
    # |profile - mean|^2 = sum(share * (share - 2 * mean)) + |mean|^2, so unsold categories need no rows.
    return (
        look_up(
            clustered_df,
            Lookup(centroids_df, ["segment", "category"]),
            spread_by="retailer_id",
        )
        .groupBy("retailer_id", "total_quantity", "segment")
        .agg(F.expr("sum(share * (share - 2 * mean)) AS own_part"))
        .join(F.broadcast(squared_norms_df), "segment")
        .selectExpr(
            "retailer_id",
            "total_quantity",
            "segment",
            "greatest(own_part + mean_length, 0D) AS distance",
        )
    )
