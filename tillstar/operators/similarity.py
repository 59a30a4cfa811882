"""Find similar strings and similar sets without an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import Lookup, look_up
from tillstar.operators.picking import top_n_per_group
from tillstar.scratch import materialize

_HASHES_PER_BAND = 4
_MISS_RATE = 1e-5
_SKETCH_SIZE = 1000


def with_edit_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each string into one row per wildcard pattern, with the wildcard inserted or replacing a character.

    ``before`` and ``after`` hold the prefix and suffix. Two strings share a pattern if and only if their
    Levenshtein distance is at most one, so near-duplicates can be found by grouping.
    """
    return df.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col)))
    ).selectExpr(
        *df.columns,
        f"left({text_col}, _step >> 1) AS before",
        f"substring({text_col}, (_step + 3) >> 1) AS after",
    )


def candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return the owner pairs ``a < b`` whose MinHash signatures match in at least one LSH band.

    The band count limits false negatives to one in 100,000 pairs at the threshold, and fewer above it.
    """
    band_miss_rate = max(1 - threshold**_HASHES_PER_BAND, _MISS_RATE)
    num_bands = math.ceil(math.log(_MISS_RATE) / math.log(band_miss_rate))
    min_hashes = (
        F.min(F.xxhash64("item", "band", F.lit(seed)))
        for seed in range(_HASHES_PER_BAND)
    )
    signatures = materialize(
        items.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("owner", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
    )
    left, right = (signatures.selectExpr("bucket", f"owner AS {side}") for side in "ab")
    return (
        look_up(left, Lookup(right, ["bucket"]), spread_by="a")
        .filter("a < b")
        .select("a", "b")
        .distinct()
    )


def _prune_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Prune candidates by their estimated Jaccard similarity, at a cost independent of set size.

    The estimate uses a bottom-k sketch of the item hashes. Its standard error is at most ``0.5 / sqrt(k)``.
    """
    sketches = materialize(
        top_n_per_group(items, ["owner"], ["item"], _SKETCH_SIZE)
        .groupBy("owner")
        .agg(
            F.collect_list("item"), F.when(F.count("*") == _SKETCH_SIZE, F.max("item"))
        )
        .toDF("owner", "items", "reach")
    )
    sketch_lookups = (
        Lookup(sketches.toDF(side, f"{side}_items", f"{side}_reach"), [side])
        for side in "ab"
    )
    # Both sketches are complete up to the lower of their hash cutoffs (``reach``).
    union_size_sql = "size(filter(array_union(a_items, b_items), item -> item <= least(a_reach, b_reach, item)))"
    jaccard_estimate = F.expr(
        f"size(array_intersect(a_items, b_items)) / {union_size_sql}"
    )
    pairs = look_up(candidates, *sketch_lookups, spread_by=F.struct("a", "b"))
    return pairs.filter(
        jaccard_estimate >= threshold - 5 * 0.5 / math.sqrt(_SKETCH_SIZE)
    ).select("a", "b")


def similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return the owner pairs ``a < b`` whose sets have a Jaccard ``similarity`` of at least the threshold.

    ``members`` has the non-null columns ``owner`` and ``item``. Candidate pairs are generated and pruned using
    fixed-size sketches. Exact similarity is computed only for pairs near or above the threshold.
    """
    hashed = members.select("owner", F.xxhash64("item").alias("item")).distinct()
    # Range partitioning lets one task compute a typical owner's whole signature, while splitting very large owners.
    items = materialize(hashed.repartitionByRange("owner", "item"))
    candidates = materialize(
        _prune_candidate_pairs(
            materialize(candidate_pairs(items, threshold)), items, threshold
        )
    )
    intersection_sizes = materialize(
        look_up(items.toDF("a", "item"), Lookup(candidates, ["a"]), spread_by="item")
        .join(items.toDF("b", "item"), ["b", "item"], "left_semi")
        .groupBy("a", "b")
        .count()
    )
    set_sizes = materialize(items.groupBy("owner").count())
    size_lookups = (
        Lookup(set_sizes.toDF(side, f"{side}_size"), [side]) for side in "ab"
    )
    return (
        look_up(intersection_sizes, *size_lookups, spread_by=F.struct("a", "b"))
        .selectExpr("a", "b", "count / (a_size + b_size - count) AS similarity")
        .filter(F.col("similarity") >= threshold)
    )
