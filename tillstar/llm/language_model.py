"""A conditional random field that labels each word of a text with its language."""

from __future__ import annotations

import dataclasses
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    make_struct_array,
    find_run_offsets,
)
from tillstar.llm.crf import forward_backward
from tillstar.llm.texts import TextParts, classify_code_points, code_points, split_words

UNDETERMINED = "und"
_SPAN_TYPE = "struct<first_word: bigint, words: bigint, lang: string>"
LABEL_TYPE = f"struct<lang: string, score: double, spans: array<{_SPAN_TYPE}>>"

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_WORDS_PER_LANGUAGE = 500
_RUNS_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 48
_MAX_RUN_LENGTH = 48
_LEARNING_RATE = 0.1


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Per-language weights for hashed affixes, hashed character n-grams, lexicon words and language transitions."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature type, yield the indices of the words that have it and their columns in ``weights``."""
        stripped_words = _strip_non_letters(words)
        lexicon_indices = (
            pc.index_in(stripped_words, self.lexicon).fill_null(-1).to_numpy()
        )
        yield np.flatnonzero(lexicon_indices >= 0), lexicon_indices[
            lexicon_indices >= 0
        ] + (1 << _FEATURE_BITS)

        char_codes, lengths = code_points(stripped_words)
        offsets = lengths_to_offsets(lengths)
        word_indices = lengths_to_parent_indices(lengths)
        ngram_hashes = np.zeros(len(char_codes) + 1, np.uint64)
        for size in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = (
                ngram_hashes[:-1] + char_codes[size - 1 :]
            ) * GOLDEN_RATIO_64
            eligible_indices = np.flatnonzero(lengths >= size)
            yield eligible_indices, _hash_feature_indices(
                ngram_hashes[offsets[eligible_indices]], "^"
            )
            yield eligible_indices, _hash_feature_indices(
                ngram_hashes[offsets[eligible_indices + 1] - size], "$"
            )
            if size <= _MAX_NGRAM_LENGTH:
                within_word = (
                    word_indices[: len(ngram_hashes)] == word_indices[size - 1 :]
                )
                yield word_indices[size - 1 :][within_word], _hash_feature_indices(
                    ngram_hashes[within_word], " "
                )

    def scores(self, words: pa.Array) -> np.ndarray:
        """Compute emission scores by summing each word's feature weights per language."""
        totals = np.zeros((len(words), len(self.languages)), np.float32)
        for word_indices, feature_indices in self.features(words):
            for language_index, weights in enumerate(self.weights):
                totals[:, language_index] += np.bincount(
                    word_indices, weights[feature_indices], len(words)
                )
        return totals

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's dominant language by expected share of letters, that share, and the language spans."""
        if not self.languages:
            return _make_labels(
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                *_make_empty_spans(len(texts)),
            )
        all_words = split_words(pc.utf8_lower(texts))
        letter_counts = _count_letters(all_words.distinct)
        words = all_words.only(letter_counts > 0)
        scores = self.scores(words.distinct).take(words.codes, axis=0)
        marginals = forward_backward(
            scores, words.offsets, self.transitions
        ).marginals()

        text_indices = lengths_to_parent_indices(words.counts)
        letters_per_word = letter_counts[letter_counts > 0][words.codes]
        expected_letters = np.column_stack(
            [
                np.bincount(text_indices, probabilities * letters_per_word, len(texts))
                for probabilities in marginals.T
            ]
        )
        language_names = np.array([*self.languages, UNDETERMINED])
        dominant_languages = language_names[
            np.where(words.counts > 0, expected_letters.argmax(axis=1), -1)
        ]

        labels = marginals.argmax(axis=1)
        positions = concat_ranges(0, all_words.counts)[
            letter_counts[all_words.codes] > 0
        ]
        span_offsets = find_run_offsets(text_indices, labels)
        first_indices = span_offsets[:-1]
        last_indices = span_offsets[1:] - 1
        spans = _make_spans(
            positions[first_indices],
            positions[last_indices] + 1 - positions[first_indices],
            language_names[labels[first_indices]],
        )
        dominant_shares = (
            expected_letters.max(axis=1)
            / np.maximum(expected_letters.sum(axis=1), 1e-9)
        ).round(4)
        return _make_labels(
            dominant_languages,
            dominant_shares,
            np.bincount(text_indices[first_indices], minlength=len(texts)),
            spans,
        )


def _hash_feature_indices(ngram_hashes: np.ndarray, feature_type: str) -> np.ndarray:
    return (
        (ngram_hashes + np.uint64(ord(feature_type))) * GOLDEN_RATIO_64
        >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)


def _strip_non_letters(words: pa.Array) -> pa.Array:
    """Strip leading and trailing digits, punctuation and symbols from each word."""
    characters = map(chr, np.flatnonzero(np.bincount(code_points(words)[0])))
    return pc.utf8_trim(
        words,
        "".join(
            char for char in characters if unicodedata.category(char)[0] not in "LM"
        ),
    )


def _count_letters(words: pa.Array) -> np.ndarray:
    char_codes, lengths = code_points(words)
    return np.diff(
        lengths_to_offsets(classify_code_points(char_codes, str.isalpha))[
            lengths_to_offsets(lengths)
        ]
    )


def _make_spans(
    start_positions: np.ndarray, word_counts: np.ndarray, languages: np.ndarray
) -> pa.StructArray:
    return make_struct_array(
        first_word=start_positions,
        words=word_counts,
        lang=pa.array(languages, pa.string()),
    )


def _make_empty_spans(num_texts: int) -> tuple[np.ndarray, pa.StructArray]:
    return np.zeros(num_texts, np.int64), _make_spans(
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, str)
    )


def _make_labels(
    languages: np.ndarray, scores: np.ndarray, span_counts: np.ndarray, spans: pa.Array
) -> pa.StructArray:
    return make_struct_array(
        lang=pa.array(languages, pa.string()),
        score=scores,
        spans=make_list_array(span_counts, spans),
    )


def train(
    passages: pa.Array, passage_languages: list[str], steps: int, seed: int
) -> LanguageModel:
    """Maximise the conditional likelihood with AdaGrad on sequences synthesised from monolingual passages.

    Concatenating runs of words from random languages yields code-switched text with a known label for every word.
    Passages without letters are ignored.
    """
    words = split_words(pc.utf8_lower(passages))
    words = words.only(_count_letters(words.distinct) > 0)
    has_words = words.counts > 0
    languages, labels = np.unique(
        np.array(passage_languages, str)[has_words], return_inverse=True
    )
    words = TextParts(
        words.distinct, words.codes, lengths_to_offsets(words.counts[has_words])
    )
    lexicon = _build_lexicon(words, labels)
    num_languages = len(languages)
    weights = np.zeros((num_languages, (1 << _FEATURE_BITS) + len(lexicon)), np.float32)
    model = LanguageModel(
        languages.tolist(), lexicon, weights, np.zeros((num_languages, num_languages))
    )

    rng = np.random.default_rng(seed)
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(steps if num_languages > 1 else 0):
        codes, targets, offsets = _sample_training_sequences(words, labels, rng)
        batch = words.distinct.take(codes)
        posterior = forward_backward(model.scores(batch), offsets, model.transitions)

        errors = np.eye(num_languages)[targets] - posterior.marginals()
        word_indices, feature_indices = map(np.concatenate, zip(*model.features(batch)))
        active_features, feature_indices = np.unique(
            feature_indices, return_inverse=True
        )
        gradient = np.array(
            [np.bincount(feature_indices, error[word_indices]) for error in errors.T]
        )
        weight_accumulator[:, active_features] += gradient**2
        model.weights[:, active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[:, active_features])
        )

        next_positions = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
        observed_counts = np.bincount(
            targets[next_positions - 1] * num_languages + targets[next_positions],
            minlength=num_languages**2,
        ).reshape(num_languages, num_languages)
        gradient = observed_counts - posterior.transition_counts()
        transition_accumulator += gradient**2
        # Use a higher learning rate because each transition has one weight, while each word has dozens.
        model.transitions[:] += (
            5 * _LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
        )
    return model


def _build_lexicon(words: TextParts, labels: np.ndarray) -> pa.Array:
    """Return the most frequent words of each language."""
    stripped_words = _strip_non_letters(words.distinct).dictionary_encode()
    codes = stripped_words.indices.to_numpy()[words.codes]
    word_labels = np.repeat(labels, words.counts)
    in_lexicon = np.zeros(len(stripped_words.dictionary), bool)
    for label in np.unique(labels):
        unique_codes, counts = np.unique(
            codes[word_labels == label], return_counts=True
        )
        in_lexicon[
            unique_codes[
                np.argsort(-counts, kind="stable")[:_LEXICON_WORDS_PER_LANGUAGE]
            ]
        ] = True
    return stripped_words.dictionary.filter(in_lexicon)


def _sample_training_sequences(
    passages: TextParts, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word codes, word labels and sequence offsets for one batch. Languages are sampled uniformly."""
    sampling_weights = 1 / np.bincount(labels)[labels]
    passage_indices = rng.choice(
        len(labels),
        _SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE,
        p=sampling_weights / sampling_weights.sum(),
    )
    passage_lengths = passages.counts[passage_indices]
    run_lengths = np.minimum(
        passage_lengths,
        (_MAX_RUN_LENGTH ** rng.random(len(passage_indices))).astype(np.int64),
    )
    run_starts = passages.offsets[passage_indices] + rng.integers(
        passage_lengths - run_lengths + 1
    )
    codes = passages.codes[concat_ranges(run_starts, run_lengths)]
    return (
        codes,
        np.repeat(labels[passage_indices], run_lengths),
        lengths_to_offsets(run_lengths)[::_RUNS_PER_SEQUENCE],
    )
