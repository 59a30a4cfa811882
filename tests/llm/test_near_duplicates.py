"""Tests for ProbMinHash against exact probability Jaccard, and for clustering against all-pairs comparison."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_docs, generate_text, split_on_whitespace
from tests.support import rows_of
from tillstar.llm.jobs import near_duplicates
from tillstar.llm.near_duplicates import _get_bucket_members, cluster_near_duplicates
from tillstar.llm.near_links import LshConfig
from tillstar.llm.probminhash import (
    probability_jaccard,
    compute_sketches,
    extract_weighted_shingles,
)
from tillstar.numeric import label_components

TEXT_PAIRS = [
    (
        "a b c d e " * 40 + generate_text(1, 12),
        "a b c d e " * 3 + generate_text(1, 12) + " f g h i j" * 9,
    ),
    (generate_text(2, 3000), f"{generate_text(2, 2500)} {generate_text(3, 500)}"),
    ("one two", "ONE\n two"),
    ("one two", "one two three"),
    ("", " "),
]


def weights_of(text):
    words = split_on_whitespace(text.lower())
    shingles = [
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ]
    return Counter(
        {shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()}
    )


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pair_counts.items()
        )
        for (xi, yi), count_i in weight_pair_counts.items()
        if xi and yi
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("texts", TEXT_PAIRS, ids=range(len(TEXT_PAIRS)))
def test_sketches_approximate_exact_similarity(texts):
    shingles = extract_weighted_shingles(pa.array(texts), 5)
    expected = reference_probability_jaccard(*map(weights_of, texts))
    assert probability_jaccard(*shingles.by_text()) == pytest.approx(expected)
    sketch_a, sketch_b = compute_sketches(shingles, 4096)
    assert (sketch_a == sketch_b).mean() == pytest.approx(expected, abs=0.03)


def test_sketches_are_independent_of_batching():
    texts = pa.array(list(itertools.chain(*TEXT_PAIRS)))
    individual_sketches = [
        compute_sketches(extract_weighted_shingles(texts[i : i + 1], 5), 64)
        for i in range(len(texts))
    ]
    assert np.array_equal(
        compute_sketches(extract_weighted_shingles(texts, 5), 64),
        np.vstack(individual_sketches),
    )


@pytest.mark.parametrize("block_size", [8, 1024])
def test_clusters_match_all_pairs_comparison(spark, as_if_large, block_size):
    rng = random.Random(0)
    dense_cluster = [
        apply_random_edits(generate_text("crowd", 200), rng.randrange(4), rng)
        for _ in range(80)
    ]
    near_threshold = [
        apply_random_edits(generate_text("template", 100), rng.randrange(1, 4), rng)
        for _ in range(70)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(text, 3, rng),
            initial=generate_text("chain", 200),
        )
    )
    shared_prefix = [
        f"{generate_text('passage', 100)} {generate_text(seed, 30)}"
        for seed in range(40)
    ]
    texts = [
        *dense_cluster,
        *near_threshold,
        *edit_chain,
        *shared_prefix,
        *(generate_text(seed, 50) for seed in range(20)),
    ]

    weights = list(map(weights_of, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = np.array(
        [
            (a, b)
            for a, b in pairs
            if reference_probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
        ]
    )
    component_ids = label_components(*edges.T, len(texts))
    clusters = [
        np.flatnonzero(component_ids == component_id) for component_id in component_ids
    ]
    expected = [
        (doc_id, members[-1], len(members), doc_id == members[-1])
        for doc_id, members in enumerate(clusters)
    ]

    result_df = cluster_near_duplicates(
        make_docs(spark, enumerate(texts)), block_size=block_size
    )
    assert rows_of(result_df.drop("digest")) == expected


def test_skewed_bucket_is_spread_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": 32})
    nodes_df = spark.range(6000).selectExpr(
        "id AS node", "1F AS places", "unhex(md5(string(id * sign(id % 3)))) sketch"
    )
    partition_ids_df = _get_bucket_members(
        nodes_df, LshConfig(bands=1), 256
    ).selectExpr("spark_partition_id()")
    partition_sizes = Counter(rows_of(partition_ids_df))
    assert partition_sizes.total() == 2000
    assert max(partition_sizes.values()) < 700


def test_keeps_one_edge_case_row_per_cluster(spark, odd_corpus):
    assert rows_of(near_duplicates(spark, odd_corpus)) == [
        (-(2**63), -(2**63), 1, True),
        *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)],
        (4, 4, 1, True),
        *[(5, 6, 4, False)] * 3,
        *[(6, 6, 4, True), (7, 7, 1, True), (7, 7, 2, True)],
        (2**63 - 1, 2**63 - 1, 1, True),
        *[(None, 7, 2, False), (None, None, 1, True), (None, None, 1, True)],
    ]
