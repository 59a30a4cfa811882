"""Match related outlets by chain name similarity or by overlapping sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import squeeze
from tillstar.operators.components import group_by_shared_keys
from tillstar.operators.joins import Lookup, look_up, repartition_for_fanout
from tillstar.operators.similarity import similar_sets, with_edit_patterns
from tillstar.scratch import materialize


def group_similar_names(retailers: DataFrame) -> DataFrame:
    """Group outlets whose names are transitively linked by single typos, ignoring case and spaces.

    A blank name does not identify a chain, so each such outlet forms its own group.
    """
    names = materialize(
        retailers.groupBy("name")
        .agg(F.min("retailer_id").alias("first_outlet"), F.count("*").alias("outlets"))
        .withColumn("plain", squeeze("name"))
        .filter("plain != ''")
    )
    normalised_names = repartition_for_fanout(names.select("plain"), "plain").distinct()
    components = group_by_shared_keys(
        names, "plain", with_edit_patterns(normalised_names, "plain")
    )
    groups = components.groupBy("component").agg(
        F.min("first_outlet").alias("group_id"),
        F.sum("outlets").alias("group_size"),
        F.min_by("name", F.struct(-F.col("outlets"), "name")).alias("group_name"),
    )
    groups_by_name = materialize(
        look_up(
            components, Lookup(materialize(groups), ["component"]), spread_by="name"
        )
    )
    return look_up(
        retailers, Lookup(groups_by_name, ["name"], "left"), spread_by="retailer_id"
    ).select(
        "retailer_id",
        F.coalesce("group_id", "retailer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_name", "name").alias("group_name"),
    )


def with_chain_names(retailers: DataFrame) -> DataFrame:
    """Return the retailer dimension with each outlet's name replaced by its chain's most common spelling."""
    chains = group_similar_names(retailers).select(
        "retailer_id", F.col("group_name").alias("name")
    )
    return retailers.drop("name").join(chains, "retailer_id").select(*retailers.columns)


def find_duplicate_outlets(facts: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return the pairs of outlets whose distinct sales have a Jaccard similarity of at least ``threshold``."""
    sales = facts.dropna(subset=["retailer_id", "product_id", "sale_date"]).select(
        F.col("retailer_id").alias("owner"),
        F.xxhash64("product_id", "sale_date", "quantity", "price").alias("item"),
    )
    return similar_sets(sales, threshold).toDF("retailer_a", "retailer_b", "similarity")
