"""Tests for generic operators: correctness against brute force, and partition balance under key skew."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import rows_of
from tillstar.numeric import label_components
from tillstar.operators.components import connected_components
from tillstar.operators.joins import Lookup, join_null_safe, look_up
from tillstar.operators.ordering import number_rows, rank_within, running_totals
from tillstar.operators.picking import max_rows_per_group, latest_per_key, most_frequent
from tillstar.operators.similarity import (
    candidate_pairs,
    similar_sets,
    with_edit_patterns,
)
from tillstar.scratch import materialize

NUM_ROWS = 12_000
NUM_TASKS = 16


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    configure({"spark.sql.shuffle.partitions": NUM_TASKS})
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "pmod(xxhash64(id), 900) AS value",
    )


def max_partition_size(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max()


@pytest.mark.parametrize(
    ("how", "nulls_match"), [("inner", True), ("inner", False), ("left", False)]
)
def test_salted_lookup_matches_plain_join_without_skew(skewed, how, nulls_match):
    lookup_df = (
        skewed.select("key")
        .distinct()
        .filter("NOT key <=> 7")
        .withColumn("label", F.hash("key"))
    )
    expected_df = (
        join_null_safe(skewed, lookup_df, ["key"], how)
        if nulls_match
        else skewed.join(lookup_df, "key", how)
    )
    salted_df = look_up(
        skewed, Lookup(lookup_df, ["key"], how, nulls_match), spread_by="id"
    )
    assert rows_of(salted_df) == rows_of(expected_df)
    assert (
        max_partition_size(salted_df) < NUM_ROWS / 4 < max_partition_size(expected_df)
    )


def test_salted_lookup_preserves_matches_with_narrower_join_key_type(spark, skewed):
    lookup_df = (
        spark.range(500)
        .selectExpr("int(id) AS key")
        .join(spark.range(500).selectExpr("int(id) AS key"), "key")
    )
    assert (
        look_up(skewed, Lookup(lookup_df, ["key"]), spread_by="id").count()
        == NUM_ROWS * 2 / 3
    )


def test_row_numbers_are_consecutive_regardless_of_partitioning(skewed):
    order = ["key", F.desc("value"), "id"]
    expected = rows_of(
        skewed.withColumn("n", F.row_number().over(Window.orderBy(*order)) + 100)
    )
    for df in (skewed.coalesce(1), skewed.repartition(7)):
        assert rows_of(number_rows(df, "n", order, after=100)) == expected


def test_running_totals_match_window_function_without_skew(skewed):
    totals_df = running_totals(skewed, ["key"], ["id"], so_far=F.col("value"))
    expected_df = skewed.withColumn(
        "so_far", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert rows_of(totals_df) == rows_of(expected_df)
    assert (
        max_partition_size(totals_df) < NUM_ROWS / 4 < max_partition_size(expected_df)
    )


@pytest.mark.parametrize(
    "value",
    ["value", "if(value < 810, 450, nullif(value, 850))"],
    ids=["few ties", "90% ties"],
)
@pytest.mark.parametrize("key", ["key", "0"])
def test_ranks_match_window_function_without_skew(skewed, key, value):
    df = materialize(skewed.withColumns({"key": F.expr(key), "value": F.expr(value)}))
    ranked_df = rank_within(df, "rank", ["key"], "value")
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert rows_of(ranked_df) == rows_of(expected_df)
    assert (
        max_partition_size(ranked_df) < NUM_ROWS / 4 < max_partition_size(expected_df)
    )


def test_selects_max_latest_and_most_frequent_per_group(spark):
    rows = [(1, 1, "b"), (1, 2, "a"), (1, 2, "b"), (1, 1, "a"), (None, 5, None)]
    df = spark.createDataFrame(rows, "k int, n int, v string")
    assert rows_of(max_rows_per_group(df, ["k"], "n")) == [
        (1, 2, "a"),
        (1, 2, "b"),
        (None, 5, None),
    ]
    assert rows_of(latest_per_key(df, ["k"], order=["n", "v"])) == [
        (1, 2, "b"),
        (None, 5, None),
    ]
    assert rows_of(most_frequent(df, ["k"], "v")) == [(1, "a", 2), (None, None, 1)]


def find_components_by_flood_fill(edges):
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
@settings(database=None, deadline=None)
def test_component_label_is_minimum_node_id(edges):
    labels = label_components(*np.array(edges).T, size=30)
    for component in find_components_by_flood_fill(edges):
        assert {labels[node] for node in component} == {min(component)}


@pytest.mark.parametrize("edges_per_task", [60, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(200)] + [
        ("hub", f"spoke{n}") for n in range(150)
    ]
    edges += [
        (f"left{rng.randrange(80)}", f"right{rng.randrange(80)}") for _ in range(100)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    )
    components = components_df.groupBy("leader").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, find_components_by_flood_fill(edges))
    )


def levenshtein_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        levenshtein_distance(a[1:], b) + 1,
        levenshtein_distance(a, b[1:]) + 1,
        levenshtein_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_strings_share_pattern_iff_edit_distance_is_one(spark):
    words = [
        "".join(letters)
        for size in range(4)
        for letters in itertools.product("ab😀", repeat=size)
    ]
    rows = rows_of(
        with_edit_patterns(
            spark.createDataFrame([(word,) for word in words], "text string"), "text"
        )
    )
    patterns = {word: {row[1:] for row in rows if row[0] == word} for word in words}
    for a, b in itertools.combinations(words, 2):
        assert bool(patterns[a] & patterns[b]) == (levenshtein_distance(a, b) == 1), (
            a,
            b,
        )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, as_if_large, threshold):
    rng = random.Random(4)
    sets = {
        set_id: {0, *rng.sample(range(12), rng.randrange(9))} for set_id in range(120)
    }
    sets |= {set_id: {0, 1000 + set_id} for set_id in range(120, 200)}
    members = [(set_id, item) for set_id, items in sets.items() for item in items] * 2
    pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    )
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert expected
    assert (
        rows_of(
            similar_sets(
                spark.createDataFrame(members, "owner long, item long"), threshold
            )
        )
        == expected
    )


def test_large_sets_pass_prefilter_and_get_exact_similarity(spark):
    spans = {1: (0, 20_000), 2: (5000, 25_000), 3: (15_000, 35_000), 4: (0, 900)}
    spans_df = spark.createDataFrame(
        [(set_id, *span) for set_id, span in spans.items()], ["owner", "first", "end"]
    )
    pairs_df = similar_sets(
        spans_df.selectExpr("owner", "explode(sequence(first, end - 1)) AS item"), 0.6
    )
    assert rows_of(pairs_df) == [(1, 2, 0.6)]


def test_sets_sampled_from_shared_items_produce_few_candidate_pairs(spark):
    items_df = spark.range(2000 * 50).selectExpr(
        "id div 50 AS owner", "pmod(xxhash64(id), 1000) AS item"
    )
    assert candidate_pairs(items_df, 0.6).count() < 2000
