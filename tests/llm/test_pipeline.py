"""Tests for the output of each corpus pipeline stage."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    collect_records,
    split_on_whitespace,
    write_corpus,
)
from tillstar.llm.jobs import read_table
from tillstar.llm.steps import materialise_step


def run_stages(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise_step(spark, name, partial(stage, spark, docs, corpus_dir))
        results.append(collect_records(docs))
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(150)}
    # Deliberately corrupted text.
    corrupted = {
        200 + i: generate_text(-i, 90).upper().replace(" ", "!! ") for i in range(40)
    }
    duplicates = {
        300: clean[0],
        301: clean[0],
        302: clean[1] + " more",
        303: corrupted[200],
    }
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3])
        for doc_id, text in (clean | corrupted | duplicates).items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *corrupted][::2]]
    filtered, exact_deduped, near_deduped, mixed, packed = run_stages(
        spark, write_corpus(tmp_path, rows, labels)
    )

    assert sorted(row["doc_id"] for row in filtered) == [*clean, 300, 301, 302]
    assert sorted(row["doc_id"] for row in exact_deduped) == [*range(1, 150), 301, 302]
    assert sorted(row["doc_id"] for row in near_deduped) == [*range(2, 150), 301, 302]
    assert all(row in near_deduped for row in mixed)
    mixed_word_counts = Counter()
    packed_word_counts = Counter()
    for row in mixed:
        mixed_word_counts[row["source"]] += len(split_on_whitespace(row["text"]))
    for chunk in packed:
        packed_word_counts[chunk["source"]] += chunk["length"]
    total = sum(len(split_on_whitespace(row["text"])) for row in near_deduped)
    assert (
        packed_word_counts
        == mixed_word_counts
        == pytest.approx({"a": total / 6, "b": total / 3, "c": total / 2}, abs=300)
    )
    assert len({(chunk["bin_id"], chunk["doc_id"]) for chunk in packed}) == len(packed)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    filtered, exact_deduped, near_deduped, mixed, packed = run_stages(
        spark, write_corpus(tmp_path, make_edge_case_documents())
    )
    assert [len(rows) for rows in (filtered, exact_deduped, near_deduped)] == [
        15,
        10,
        9,
    ]
    assert (
        sum(chunk["length"] for chunk in packed)
        == sum(len(split_on_whitespace(row["text"])) for row in mixed)
        > 0
    )
