"""Recommend products that an outlet does not sell yet, based on outlets with a similar assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.clustering import cluster_outlets
from tillstar.operators.joins import Lookup, look_up, repartition_for_fanout
from tillstar.operators.ordering import running_totals
from tillstar.operators.picking import top_n_per_group
from tillstar.scratch import materialize

WHOLE_MARKET_GROUP_ID = -1
RANKS_PER_CHUNK = 4096


def _assign_peer_groups(listings: DataFrame, num_groups: int, seed: int) -> DataFrame:
    size_lookup = Lookup(
        materialize(listings.groupBy("retailer_id").count()), ["retailer_id"]
    )
    assortments = look_up(listings, size_lookup, spread_by="product_id")
    profiles = materialize(
        assortments.selectExpr(
            "retailer_id", "product_id AS item", "1 / sqrt(count) AS value"
        )
    )
    return cluster_outlets(profiles, num_groups, passes=6, by_angle=True, seed=seed)


def _rank_products_by_popularity(
    listings: DataFrame, peer_groups: DataFrame
) -> DataFrame:
    """Rank products by outlet count within each peer group and market-wide; ``place`` 1 is the most widely sold."""
    outlet_counts = (
        listings.join(peer_groups, "retailer_id")
        .withColumn(
            "segment", F.explode(F.array("segment", F.lit(WHOLE_MARKET_GROUP_ID)))
        )
        .groupBy("segment", "product_id")
        .count()
    )
    return running_totals(
        outlet_counts, ["segment"], [F.desc("count"), "product_id"], place=F.lit(1)
    ).drop("count")


def _generate_candidate_ranks(outlets: DataFrame, rankings: DataFrame) -> DataFrame:
    """Generate ranks 1 to ``depth`` in each outlet's peer group, and market-wide if the group has too few products."""
    # One row per peer group, so safe to broadcast.
    ranking_sizes = rankings.groupBy("segment").agg(F.count("*").alias("length"))
    segments = F.array_compact(
        F.array(
            "segment", F.when(F.col("length") < F.col("depth"), WHOLE_MARKET_GROUP_ID)
        )
    )
    # Generate ranks in chunks to spread the largest outlets across tasks and avoid skew.
    chunks = (
        outlets.join(F.broadcast(ranking_sizes), "segment")
        .select("retailer_id", "depth", F.explode(segments).alias("segment"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(RANKS_PER_CHUNK)))
        )
    )
    ranks = F.sequence("first", F.least(F.col("first") + RANKS_PER_CHUNK - 1, "depth"))
    return repartition_for_fanout(chunks, "retailer_id", "first").select(
        "retailer_id", "segment", F.explode(ranks).alias("place")
    )


def recommend_products(
    facts: DataFrame, top_n: int = 10, num_groups: int = 16, seed: int = 0
) -> DataFrame:
    """Recommend ``top_n`` products that each outlet has not sold, ranked best first by ``position``.

    Outlets are clustered by assortment and get their peer group's most widely sold products, then the whole
    market's. An outlet that sells n products needs only the first ``n + top_n`` entries of a ranking, so the
    candidate count scales with the sales rather than with outlets times products.
    """
    listings = materialize(
        facts.select("retailer_id", "product_id").dropna().distinct()
    )
    peer_groups = _assign_peer_groups(listings, num_groups, seed)
    rankings = materialize(_rank_products_by_popularity(listings, peer_groups))

    depths = listings.groupBy("retailer_id").agg((F.count("*") + top_n).alias("depth"))
    candidate_ranks = _generate_candidate_ranks(
        depths.join(peer_groups, "retailer_id"), rankings
    )
    # Force a sort-merge join: Spark estimates the candidate ranks at their pre-explode size and would broadcast them.
    candidates = (
        look_up(
            candidate_ranks,
            Lookup(rankings.hint("merge"), ["segment", "place"]),
            spread_by="retailer_id",
        )
        .join(listings, ["retailer_id", "product_id"], "left_anti")
        .groupBy("retailer_id", "product_id")
        .agg(
            F.max("segment").alias("segment"),
            F.max_by("place", "segment").alias("place"),
        )
    )
    recommendations = top_n_per_group(
        candidates, ["retailer_id"], [F.desc("segment"), "place"], top_n
    )
    return recommendations.select("retailer_id", "position", "product_id")
