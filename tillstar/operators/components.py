"""Connected components, for grouping records that are transitively linked by shared keys."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.numeric import label_components
from tillstar.operators.joins import Lookup, look_up
from tillstar.scratch import materialize

EDGES_PER_TASK = 500_000


def _find_local_leaders(edges_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Map each node to the node with the lowest random priority reachable within any single edge shard."""

    def find_shard_leaders(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([pdf["a"], pdf["b"]])
        priorities = np.concatenate([pdf["a_priority"], pdf["b_priority"]])
        nodes = pd.Index(pd.unique(endpoints[np.argsort(priorities)]))
        labels = label_components(
            nodes.get_indexer(pdf["a"]), nodes.get_indexer(pdf["b"]), len(nodes)
        )
        return pd.DataFrame({"node": nodes, "leader": nodes[labels]})

    node_type = edges_df.schema["a"].dataType.simpleString()
    return (
        edges_df.withColumns(
            {
                f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in "ab"
            }
        )
        .withColumn("shard", F.pmod(F.xxhash64("a", "b"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInPandas(find_shard_leaders, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader"))
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its component's representative node, ``leader``.

    Each iteration contracts nodes into their local leaders and keeps only the edges between different leaders.
    Random priorities shrink even a long path by a constant factor per iteration (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Sharding by edge avoids skew from high-degree nodes.
    """
    contractions = []
    for seed in itertools.count():
        edges_df = materialize(
            edges_df.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        num_shards = max(1, math.ceil(edges_df.count() / edges_per_task))
        leaders_df = materialize(_find_local_leaders(edges_df, num_shards, seed))
        if num_shards == 1:
            break
        contractions.append(leaders_df)
        lookups = (
            Lookup(leaders_df.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
            for endpoint in "ab"
        )
        edges_df = look_up(edges_df, *lookups, spread_by=F.struct("a", "b")).selectExpr(
            "a_leader AS a", "b_leader AS b"
        )

    for contraction_df in reversed(contractions):
        resolved_df = look_up(
            contraction_df,
            Lookup(leaders_df.toDF("leader", "final"), ["leader"], "left"),
            spread_by="node",
        )
        leaders_df = materialize(
            resolved_df.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return leaders_df


def group_by_shared_keys(df: DataFrame, node_col: str, keys_df: DataFrame) -> DataFrame:
    """Add a ``component`` label common to all nodes that are transitively connected by shared keys.

    ``keys_df`` maps nodes to keys; its columns other than ``node_col`` form the key. Each node is linked only to
    the lowest node with that key, so a key with n nodes produces n edges rather than one per pair.
    """
    key_cols = [name for name in keys_df.columns if name != node_col]
    min_nodes_df = (
        keys_df.groupBy(*key_cols)
        .agg(F.min(node_col).alias("b"), F.count("*").alias("nodes"))
        .where("nodes > 1")
    )
    edges_df = look_up(
        keys_df, Lookup(materialize(min_nodes_df), key_cols), spread_by=node_col
    ).select(F.col(node_col).alias("a"), "b")
    components_df = connected_components(edges_df).toDF(node_col, "component")
    labelled_df = look_up(
        df, Lookup(components_df, [node_col], "left"), spread_by=F.struct(*df.columns)
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_col))
