"""Language-independent text statistics that distinguish prose from lists, noise and repetition."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    lengths_to_parent_indices,
    find_run_offsets,
)
from tillstar.llm.documents import valid_utf8_text
from tillstar.llm.steps import map_texts
from tillstar.llm.texts import (
    classify_code_points,
    code_points,
    split_lines,
    split_words,
)

STATISTICS = (
    "capitals",
    "other_letters",
    "digits",
    "sentence_marks",
    "white_space",
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
    "doubled_words",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
)
_CHARACTER_CLASSES = STATISTICS[:6]


def text_statistics(text: Column | str = "text") -> Column:
    """Compute ``STATISTICS`` over the whole text as an array of logarithms and ratios, all 0 for null or empty text."""
    return map_texts(valid_utf8_text(text), describe, "array<double>")


def describe(texts: pa.Array) -> pa.ListArray:
    stats = _character_shares(texts) | _word_statistics(texts)
    stats |= _line_statistics(texts, np.expm1(stats["log_words"]))
    matrix = np.column_stack([stats[name] for name in STATISTICS])
    return make_list_array(np.full(len(texts), len(STATISTICS)), matrix.ravel())


def _classify_character(character: str) -> int:
    class_matches = (
        character.isupper(),
        unicodedata.category(character)[0] in "LM",
        character.isdigit(),
        character in ".,;:。、，",
        character.isspace(),
        True,
    )
    return class_matches.index(True)


def _character_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    points, lengths = code_points(texts)
    num_classes = len(_CHARACTER_CLASSES)
    bin_indices = lengths_to_parent_indices(
        lengths
    ) * num_classes + classify_code_points(points, _classify_character)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return dict(zip(_CHARACTER_CLASSES, counts.T / np.maximum(lengths, 1)))


def _group_means(
    text_indices: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.bincount(text_indices, values, len(counts)) / np.maximum(counts, 1)


def _count_codes(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and frequency of each distinct (text, code) pair. Codes must fit in 40 bits."""
    keys = np.sort(text_indices << 40 | codes)
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]] >> 40, np.diff(run_offsets)


def _duplicate_share(
    text_indices: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    text_indices, frequencies = _count_codes(text_indices, codes)
    return _group_means(text_indices, frequencies - 1, counts)


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    codes, counts = words.codes, words.counts
    text_indices = lengths_to_parent_indices(counts)
    lengths = pc.utf8_length(words.distinct).to_numpy()[codes]

    term_text_indices, term_frequencies = _count_codes(text_indices, codes)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, term_text_indices, term_frequencies)

    same_text = text_indices[1:] == text_indices[:-1]
    bigram_text_indices = text_indices[1:][same_text]
    left_codes = codes[:-1][same_text]
    right_codes = codes[1:][same_text]
    bigram_hashes = (
        (left_codes << 32 | right_codes).astype(np.uint64) * GOLDEN_RATIO_64
        >> np.uint64(24)
    ).astype(np.int64)
    return {
        "log_words": np.log1p(counts),
        "log_word_length": np.log1p(_group_means(text_indices, lengths, counts)),
        "short_words": _group_means(text_indices, lengths <= 1, counts),
        "long_words": _group_means(text_indices, lengths >= 20, counts),
        "repeated_words": _group_means(term_text_indices, term_frequencies - 1, counts),
        "commonest_word": max_frequencies / np.maximum(counts, 1),
        "repeated_word_pairs": _duplicate_share(
            bigram_text_indices, bigram_hashes, counts
        ),
        "doubled_words": _group_means(
            bigram_text_indices, left_codes == right_codes, counts
        ),
    }


def _line_statistics(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    lines = split_lines(texts)
    text_indices = lengths_to_parent_indices(lines.counts)
    ends_sentence = pc.match_substring_regex(
        lines.distinct, r"[\pL\pN][.!?。][\"')]?\s*$"
    ).to_numpy(zero_copy_only=False)
    return {
        "log_words_per_line": np.log1p(word_counts / np.maximum(lines.counts, 1)),
        "repeated_lines": _duplicate_share(text_indices, lines.codes, lines.counts),
        "finished_lines": _group_means(
            text_indices, ends_sentence[lines.codes], lines.counts
        ),
    }
