"""Tests for the quality classifier: components against reference formulas, and accuracy on held-out labels."""

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LABEL_SCHEMA,
    make_docs,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import data_dir, rows_of, collect_sorted_values
from tillstar.llm.jobs import quality_scores
from tillstar.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    isotonic_fit,
)
from tillstar.llm.statistics import STATISTICS, describe


def test_computes_statistics_for_short_text():
    empty_stats, text_stats = describe(
        pa.array(["", "Aa b b\nAa b b\n9 $."])
    ).to_pylist()
    assert empty_stats == [0] * len(STATISTICS)
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            "capitals": 2 / 18,
            "other_letters": 6 / 18,
            "digits": 1 / 18,
            "sentence_marks": 1 / 18,
            "white_space": 7 / 18,
            "symbols": 1 / 18,
            "log_words": math.log(9),
            "log_word_length": math.log(1 + 11 / 8),
            "short_words": 5 / 8,
            "long_words": 0,
            "repeated_words": 4 / 8,
            "commonest_word": 4 / 8,
            "repeated_word_pairs": 2 / 8,
            "doubled_words": 2 / 8,
            "log_words_per_line": math.log(1 + 8 / 3),
            "repeated_lines": 1 / 3,
            "finished_lines": 0,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 8000, bandwidth=2, seed=0)(
        pa.array(points.tolist())
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.05
    )


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
@settings(database=None, deadline=None)
def test_isotonic_fit_matches_min_max_formula(points):
    values, weights = np.array(points).T

    def weighted_mean(first, last):
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    indices = range(len(points))
    expected = [
        max(
            min(weighted_mean(first, last) for last in indices[i:])
            for first in indices[: i + 1]
        )
        for i in indices
    ]
    assert isotonic_fit(values, weights) == pytest.approx(expected)


def test_distributed_fit_matches_ridge_solution(spark):
    texts = [generate_text(doc_id, 20 + doc_id) for doc_id in range(40)]
    labels = np.arange(40) % 2
    labels_df = make_docs(spark, enumerate(labels.tolist()), LABEL_SCHEMA)
    model = fit_quality_model(
        compute_document_statistics(make_docs(spark, enumerate(texts))),
        labels_df,
        size=16,
        penalty=0.5,
    )
    features = model.features(describe(pa.array(texts)))
    assert (features.T @ features + 0.5 * np.eye(16)) @ model.weights == pytest.approx(
        features.T @ (labels - 0.5)
    )


def test_predicts_held_out_labels(spark):
    corpus_dir = data_dir("sf0.01")
    scored_pdf = (
        quality_scores(spark, corpus_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{corpus_dir}/labels.parquet"))
    )
    held_out_pdf = scored_pdf[scored_pdf["held_out"]]
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() >= 0.95
    assert ((held_out_pdf["score"] - held_out_pdf["quality"]) ** 2).mean() < 0.02


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [
        (doc_id, 0) for doc_id in range(30) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    scored_df = quality_scores(
        spark,
        write_corpus(
            tmp_path,
            [(doc_id, generate_text(doc_id, 9)) for doc_id in range(30)],
            labels,
        ),
    )
    assert rows_of(scored_df) == [
        (doc_id, (doc_id, 0) in labels, 0.5, 1) for doc_id in range(30)
    ]


def test_assigns_valid_probability_to_all_edge_case_rows(spark, odd_corpus):
    scored_df = quality_scores(spark, odd_corpus)
    scores = collect_sorted_values(scored_df, "score")
    assert (
        len(scores) == len(make_edge_case_documents())
        and 0 <= scores[0] <= scores[-1] <= 1
    )
    assert (
        len(set(collect_sorted_values(scored_df.where("doc_id IN (1, 2)"), "score")))
        == 1
    )
