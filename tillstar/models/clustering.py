"""K-means for sparse profiles of any dimensionality, with both profiles and centroids stored as DataFrames.

MLlib broadcasts dense centroids to every task, which limits how many products or categories a profile can cover.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import Lookup, look_up
from tillstar.scratch import materialize

# Number of outlets sampled to initialise the centroids. Only their Gram matrix is collected, not their profiles.
SEED_SAMPLE_SIZE = 256
_SEED_TRIALS = 16


def cluster_outlets(
    profiles: DataFrame,
    num_clusters: int,
    passes: int,
    by_angle: bool = False,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Assign each ``retailer_id`` a ``segment`` below ``num_clusters``, given one profile ``value`` per ``item``.

    Identical profiles share a segment, so there may be fewer segments than requested. With ``by_angle``, unit-length
    profiles are assigned by cosine similarity. Stops once an iteration reassigns at most ``tolerance`` of the outlets.
    """
    assignments = _initial_assignments(profiles, num_clusters, seed)
    for _ in range(passes):
        nearest = _assign_nearest_centroids(
            profiles, assignments, num_clusters, by_angle
        )
        assignments = materialize(
            nearest.join(
                assignments.selectExpr("retailer_id", "segment AS old"),
                "retailer_id",
                "left",
            )
        )
        reassigned_count, outlet_count = assignments.agg(
            F.expr("count_if(NOT segment <=> old)"), F.count("*")
        ).first()
        if reassigned_count <= tolerance * outlet_count:
            break
    return assignments.select("retailer_id", "segment")


def _assign_nearest_centroids(
    profiles: DataFrame, assignments: DataFrame, num_clusters: int, by_angle: bool
) -> DataFrame:
    segments = range(num_clusters)
    assigned_profiles = look_up(
        profiles, Lookup(assignments, ["retailer_id"]), spread_by="item"
    )
    sum_exprs = (F.expr(f"sum(if(segment = {s}, value, 0)) AS s{s}") for s in segments)
    sums = materialize(assigned_profiles.groupBy("item").agg(*sum_exprs))
    squared_norms = sums.agg(*(F.expr(f"sum(s{s} * s{s})") for s in segments)).first()
    cluster_sizes = (
        {} if by_angle else dict(assignments.groupBy("segment").count().collect())
    )

    # The |profile|^2 term of the squared distance is constant, so compare only |centroid|^2 - 2 dot(profile, centroid).
    costs = []
    for segment, squared_norm in enumerate(squared_norms):
        scale = squared_norm and cluster_sizes.get(segment, squared_norm**0.5)
        dot = F.sum(F.col("value") * F.col(f"s{segment}"))
        costs.append(
            F.round(squared_norm / scale**2 - 2 * dot / scale, 10)
            if scale
            else F.lit(np.inf)
        )
    joined = look_up(
        profiles, Lookup(sums, ["item"], "left"), spread_by="retailer_id"
    ).fillna(0.0)
    outlet_costs = joined.groupBy("retailer_id").agg(F.array(*costs).alias("costs"))
    return outlet_costs.selectExpr(
        "retailer_id", "int(array_position(costs, array_min(costs)) - 1) AS segment"
    )


def _initial_assignments(
    profiles: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Return initial segment assignments for a bounded sample of the outlets."""
    outlets = (
        profiles.select("retailer_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "retailer_id"))
    )
    ids = sorted(outlet for (outlet,) in outlets.limit(SEED_SAMPLE_SIZE).collect())
    sample = profiles.filter(F.col("retailer_id").isin(ids))
    left, right = (
        sample.selectExpr(f"retailer_id AS {side}", "item", f"value AS {side}_value")
        for side in "ab"
    )
    dot_products = (
        left.join(right, "item")
        .groupBy("a", "b")
        .agg(F.expr("round(sum(a_value * b_value), 12)"))
        .toArrow()
    )
    gram = np.zeros((len(ids), len(ids)))
    gram[
        np.searchsorted(ids, dot_products["a"]), np.searchsorted(ids, dot_products["b"])
    ] = dot_products[2]
    rng = np.random.default_rng(seed)
    trials = [
        _kernel_k_means(gram, num_clusters, rng)
        for _ in range(_SEED_TRIALS if ids else 0)
    ]
    _, segments = min(trials, default=(0, []))
    return materialize(
        profiles.sparkSession.createDataFrame(
            zip(ids, segments), "retailer_id bigint, segment int"
        )
    )


def _kernel_k_means(
    gram: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list[int]]:
    """Run kernel k-means once on a Gram matrix with k-means++ initialisation, and return the cost and labels."""
    squared_norms = np.diag(gram)
    pairwise_distances = np.maximum(
        squared_norms[:, None] + squared_norms - 2 * gram, 0
    )
    seed_indices = [rng.integers(len(gram))]
    while (
        len(seed_indices) < num_clusters
        and (min_distances := pairwise_distances[seed_indices].min(axis=0)).max() > 1e-9
    ):
        seed_indices.append(
            rng.choice(len(gram), p=min_distances / min_distances.sum())
        )
    distances = pairwise_distances[seed_indices]
    for _ in range(20):
        labels = distances.argmin(axis=0)
        weights = np.unique(labels)[:, None] == labels
        weights = weights / weights.sum(axis=1, keepdims=True)
        dot_products = weights @ gram
        distances = (
            squared_norms
            - 2 * dot_products
            + (dot_products * weights).sum(axis=1, keepdims=True)
        )
    return distances.min(axis=0).sum(), distances.argmin(axis=0).tolist()
