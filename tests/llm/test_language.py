"""Tests for forward-backward against brute-force enumeration, and for the model on unseen and code-switched text."""

import itertools
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import make_edge_case_documents, generate_text, write_corpus
from tests.support import data_dir, rows_of
from tillstar.llm.crf import forward_backward
from tillstar.llm.jobs import document_languages
from tillstar.llm.language_model import train


@pytest.fixture(scope="module")
def model():
    languages = ["en", "de", "es"] * 20
    passages = [generate_text(seed, 60, lang) for seed, lang in enumerate(languages)]
    return train(pa.array([*passages, "123"]), [*languages, "digits"], steps=60, seed=0)


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9])
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        positions = np.arange(start, end)
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-5)
    assert posterior.transition_counts() == pytest.approx(counts, abs=1e-5)


def test_code_switched_text_is_split_at_language_boundaries(model):
    text = f"{generate_text('a', 30, 'de')} 42 {generate_text('b', 5, 'es').upper()} {generate_text('c', 12, 'en')}"
    (prediction,) = model.label(pa.array([text])).to_pylist()
    assert [tuple(span.values()) for span in prediction["spans"]] == [
        (0, 30, "de"),
        (31, 5, "es"),
        (36, 12, "en"),
    ]
    assert prediction["lang"] == "de" and 0.55 < prediction["score"] < 0.75


def test_learned_transitions_label_unknown_word_from_context(model):
    assert (
        model.languages == ["de", "en", "es"]
        and (model.transitions.argmax(axis=1) == [0, 1, 2]).all()
    )
    texts = [
        f"{generate_text('a', 4, lang)} жжж {generate_text('b', 4, lang)}"
        for lang in model.languages
    ]
    assert [
        len(prediction["spans"])
        for prediction in model.label(pa.array(texts)).to_pylist()
    ] == [1, 1, 1]


@pytest.mark.parametrize("texts", [[""], ["12 ..."], ["a"], ["", "é", "- -", "ab cd"]])
def test_texts_without_letters_are_undetermined(model, texts):
    predictions = model.label(pa.array(texts)).to_pylist()
    assert [prediction["lang"] != "und" for prediction in predictions] == [
        any(map(str.isalpha, text)) for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark):
    corpus_dir = data_dir("sf0.01")
    predictions_pdf = (
        document_languages(spark, corpus_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert (
        predictions_pdf[predictions_pdf["held_out"]].eval("lang_pred == lang").mean()
        >= 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(20)]
    languages = ["de" if is_held_out else "en" for is_held_out in held_out]
    corpus_dir = write_corpus(
        tmp_path,
        [
            (doc_id, generate_text(doc_id, 30, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )
    assert rows_of(document_languages(spark, corpus_dir)) == [
        (*entry, "en", 1.0, 1) for entry in enumerate(held_out)
    ]


def test_labels_all_edge_case_rows(spark, odd_corpus):
    predictions = rows_of(
        document_languages(spark, odd_corpus), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [doc_id for doc_id, lang, _ in predictions if lang == "und"] == [1, 2, 3, 4]
