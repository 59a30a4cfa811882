"""Tests for best-fit packing against a linear scan of all bins, and for the packing constraints."""

import random
from collections import Counter

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    make_docs,
    make_edge_case_documents,
    generate_text,
    collect_records,
    split_on_whitespace,
)
from tests.support import data_dir, rows_of
from tillstar.llm.jobs import packed_sequences
from tillstar.llm.packing import PackingItem, pack_best_fit, pack_documents

PIECES = st.builds(
    PackingItem,
    st.integers(1, 10),
    st.sampled_from([1, 2, 4]),
    st.sampled_from([0, 1, 2]),
    st.just(0),
)


@given(st.lists(PIECES))
@settings(database=None, deadline=None)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins, expected = [], []
    for item in items:
        loads = [sum(member.length for member in contents) for contents in bins]
        compatible_bins = [
            (-load, bin_id)
            for bin_id, (load, contents) in enumerate(zip(loads, bins))
            if load + item.length <= 10
            and len({member.source for member in [*contents, item]}) <= 2
            and not any(member.cluster == item.cluster != 0 for member in contents)
        ]
        negated_load, bin_id = min(compatible_bins, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(item)
        expected.append((bin_id, -negated_load))
    assert list(pack_best_fit(items, 10, most_sources=2)) == expected


def test_constraints_hold_with_heavily_duplicated_text(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.randrange(1, 150)),
            None,
            rng.choice("abcde"),
        )
        for doc_id in range(2200)
    ]
    rows += [(-1, generate_text("common", 30), None, "a")] * 1100
    options = {
        "capacity": 100,
        "most_sources": 2,
        "keep_apart": [("a", "b")],
        "pieces_per_shard": 1000,
    }
    packed = rows_of(pack_documents(make_docs(spark, rows), **options))
    assert packed == rows_of(pack_documents(make_docs(spark, rows[::-1]), **options))

    chunks_pdf = pd.DataFrame(
        packed, columns="doc_id copy source cluster start length bin offset".split()
    )
    assert chunks_pdf["length"].sum() == sum(
        len(split_on_whitespace(text)) for _, text, *_ in rows
    )
    assert (
        not chunks_pdf.duplicated(["doc_id", "copy", "start"]).any()
        and not chunks_pdf.duplicated(["bin", "cluster"]).any()
    )
    bins = chunks_pdf.sort_values("offset").groupby("bin")
    assert (
        bins["length"].cumsum().sort_index()
        == chunks_pdf["offset"] + chunks_pdf["length"]
    ).all()
    assert all(
        len(sources) <= 2 and sources != {"a", "b"}
        for sources in bins["source"].agg(set)
    )
    # Each duplicate needs its own bin, as does each chunk that is too long to share a bin with a duplicate.
    min_bins = 1100 + (chunks_pdf["length"] > 70).sum()
    assert bins["length"].sum().max() == 100 and bins.ngroups < 1.1 * min_bins
    assert (chunks_pdf["bin"] // 2**32).value_counts().max() < 1100


def test_bin_utilisation_is_high_for_typical_documents(spark):
    chunks_pdf = packed_sequences(spark, data_dir("sf0.01")).toPandas()
    assert chunks_pdf.groupby("bin_id")["length"].sum().mean() >= 0.95 * 2048


def test_supports_custom_size_and_cluster_columns(spark):
    docs = make_docs(spark, [(doc_id,) for doc_id in (1, 2, 3, 4)])
    packed_df = pack_documents(
        docs, 10, size=F.col("doc_id"), cluster=F.expr("if(doc_id > 2, 7, NULL)")
    )
    assert rows_of(packed_df, "doc_id", "bin_id", "bin_offset") == [
        (1, 0, 6),
        (2, 0, 4),
        (3, 1, 0),
        (4, 0, 0),
    ]


def test_packs_every_word_of_edge_case_rows_exactly_once(spark, odd_corpus):
    chunks = collect_records(packed_sequences(spark, odd_corpus))
    sizes = [
        (doc_id, len(split_on_whitespace(text)))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    expected = [
        (doc_id, start, min(size - start, 2048))
        for doc_id, size in sizes
        for start in range(0, size or 1, 2048)
    ]
    assert Counter(
        (chunk["doc_id"], chunk["start"], chunk["length"]) for chunk in chunks
    ) == Counter(expected)
    assert all((chunk["bin_id"] is None) == (chunk["length"] == 0) for chunk in chunks)
    assert len({chunk["bin_id"] for chunk in chunks if chunk["doc_id"] in (5, 6)}) == 4
