"""Tests for source mixing against sequential Sainte-Lague apportionment and iterative water-filling."""

import random
from collections import Counter

import pandas as pd
import pytest

from tests.llm.support import (
    make_docs,
    make_edge_case_documents,
    generate_text,
    collect_records,
    split_on_whitespace,
)
from tests.support import rows_of
from tillstar.llm import mixing
from tillstar.llm.jobs import source_mix
from tillstar.llm.mixing import (
    apportion,
    assign_round_robin_weights,
    apply_mix_plan,
    plan_mix,
)


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if weights[source] * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= newly_capped


def test_quotas_match_sequential_sainte_lague_apportionment(spark, as_if_large):
    rng = random.Random(1)
    votes = {
        f"s{index:02}": rng.choice([0.4, 1.5, 7.0, rng.uniform(0, 300)])
        for index in range(30)
    }
    allocation, history = dict.fromkeys(votes, 0), []
    for _ in range(round(sum(votes.values()))):
        allocation[
            max(votes, key=lambda source: votes[source] / (2 * allocation[source] + 1))
        ] += 1
        history.append(dict(allocation))
    cumulative_quotas = [
        history[round(sum(votes.values()) * shard / 5) - 1] for shard in range(1, 6)
    ]

    sources_df = spark.createDataFrame(
        [(*entry, 999) for entry in votes.items()], ["source", "votes", "most_seats"]
    )
    assert rows_of(apportion(sources_df, 5)) == [
        (source, [quotas[source] for quotas in cumulative_quotas]) for source in votes
    ]


def test_edge_case_rows_meet_source_targets(spark, odd_corpus):
    sizes = Counter()
    for _, text, _, source in make_edge_case_documents():
        sizes[source] += len(split_on_whitespace(text))
    targets = compute_reference_targets(sizes)
    rows = collect_records(source_mix(spark, odd_corpus))
    assert sorted(row["size"] for row in rows) == sorted(
        len(split_on_whitespace(row[1])) for row in make_edge_case_documents()
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in rows)


def test_every_shard_matches_source_weights_regardless_of_partitioning(
    spark, as_if_large, monkeypatch
):
    rows = [
        (doc_id, generate_text(doc_id, 20 + doc_id % 50), None, "aaaabc"[doc_id % 6])
        for doc_id in range(600)
    ]
    docs = make_docs(spark, rows)
    stored_dfs = []
    original_store = mixing.store
    monkeypatch.setattr(
        mixing, "store", lambda df: stored_dfs.append(df) or original_store(df)
    )
    weights_df = assign_round_robin_weights(docs, [1, 2, 3])
    plan_df = plan_mix(docs, weights_df, shards=4)
    plan_rows = sorted(collect_records(plan_df), key=lambda row: row["doc_id"])
    repartitioned_plan_df = plan_mix(
        make_docs(spark, rows[::-1]).repartition(5), weights_df, shards=4
    )
    assert plan_rows == sorted(
        collect_records(repartitioned_plan_df), key=lambda row: row["doc_id"]
    )
    assert not any(
        "Python" in df._jdf.queryExecution().executedPlan().toString()
        for df in [*stored_dfs, plan_df]
    )

    chunks_pdf = pd.DataFrame(
        [
            chunk | {"source": row["source"]}
            for row in plan_rows
            for chunk in row["pieces"]
        ]
    )
    word_counts = chunks_pdf.pivot_table("words", "shard", "source", "sum")
    assert list((word_counts / word_counts.sum().sum()).stack()) == pytest.approx(
        [1 / 24, 2 / 24, 3 / 24] * 4, rel=0.04
    )
    assert sum(row["taken"] % row["size"] > 0 for row in plan_rows) <= 2 * 3

    copy_counts = Counter(
        doc_id for doc_id, *_ in rows_of(apply_mix_plan(docs, plan_df))
    )
    assert copy_counts == Counter({row["doc_id"]: row["copies"] for row in plan_rows})


def test_unweighted_source_is_excluded_and_upsampling_is_capped(spark):
    docs = make_docs(
        spark, [(1, "a b", None, "small"), (2, "word " * 100, None, "large")]
    )
    weights_df = spark.createDataFrame([("small", 1.0)], ["source", "weight"])
    assert rows_of(plan_mix(docs, weights_df), "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 0.0, 0),
    ]
