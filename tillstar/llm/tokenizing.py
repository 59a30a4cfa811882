"""Encode batches of texts with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstar.llm.arrays import make_list_array, lengths_to_offsets
from tillstar.llm.texts import byte_lengths, joined_bytes, split_words, text_slices

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 512
# Normalisers that never merge characters across whitespace or depend on adjacent words.
_WORDWISE_NORMALISERS = [
    *(
        {"type": normaliser_type}
        for normaliser_type in (
            "NFC",
            "NFD",
            "NFKC",
            "NFKD",
            "Lowercase",
            "StripAccents",
        )
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Latin and Russian letters present in every Unicode version, except İ, whose lowercase ends in a combining mark.
_PLAIN_RANGES = ["A-Z", "a-z", "À-Ö", "Ø-ö", "ø-į", "ı-ſ", "А-я"]
_PLAIN_WORD_PATTERN = f"^[{''.join(_PLAIN_RANGES)}]+$"
_PROBE_TEXT = " ".join(
    [
        " It's  2 40\tthe\n\nend , .\r\n'' - -\vÉté\f\u0301a 中 文",
        *(f"Word{char}" for char in string.punctuation),
        *(
            f"{chr(code_point)}:"
            for first, _, last in _PLAIN_RANGES
            for code_point in range(ord(first), ord(last) + 1)
        ),
    ]
)


class TextEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``, without truncation or padding.

    Many tokenizers drop whitespace and encode each word independently of adjacent words and trailing punctuation.
    For those, each distinct word is encoded once and cached, which is several times faster; the cache is cleared
    when full. Support for this fast path is detected from the tokenizer config and verified on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.highest_id + 1, bool)
        if suffix := config["model"].get("end_of_word_suffix"):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

        normaliser = config["normalizer"] or {"normalizers": []}
        normalisers = normaliser.get("normalizers", [normaliser])
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._lowers = {"type": "Lowercase"} in normalisers
        self.word_by_word = (
            all(step in _WORDWISE_NORMALISERS for step in normalisers)
            and all(
                token.split() == [token] and not token[0].isalpha()
                for token in added_tokens
            )
            and self._encode_by_word(pa.array([_PROBE_TEXT]))
            == self._encode_whole(pa.array([_PROBE_TEXT]))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the full list of token ids for each text."""
        return (
            self._encode_by_word(texts)
            if self.word_by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for row_slice in text_slices(texts, 1 << 18):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            chunks.append(
                make_list_array(
                    np.array([len(ids) for ids in id_lists]),
                    np.fromiter(itertools.chain(*id_lists), np.uint32),
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        word_parts = self._letters_and_punctuation(words.distinct).dictionary_encode()
        ids_by_part = self._look_up(word_parts.dictionary).take(word_parts.indices)
        ids_by_word = _concat_lists(ids_by_part, np.arange(0, len(ids_by_part) + 1, 2))
        return _concat_lists(ids_by_word.take(words.codes), words.offsets)

    def _letters_and_punctuation(self, words: pa.Array) -> pa.Array:
        """Split each plain word into letters and trailing punctuation; pair any other word with an empty string."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        lengths = byte_lengths(words)
        is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
        split_points = np.where(is_plain, byte_lengths(stems), lengths)
        data = joined_bytes(
            pc.if_else(is_plain, pc.ascii_lower(words), words)
            if self._lowers
            else words
        )
        offsets = lengths_to_offsets(
            np.column_stack([split_points, lengths - split_points]).ravel()
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Hashing the batch's words and scanning the cache is cheaper than the reverse.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_misses = cache_misses[is_plain]
        other_misses = cache_misses[~is_plain]
        cache_indices[np.concatenate([plain_misses, other_misses])] = len(
            self._words
        ) + np.arange(len(cache_misses))
        batches = (
            words.take(plain_misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(plain_misses), _WORDS_PER_CALL)
        )
        encoded = [
            *map(self._encode_plain, batches),
            self._encode_whole(words.take(other_misses)),
        ]
        self._words = pa.concat_arrays(
            [self._words, words.take(plain_misses), words.take(other_misses)]
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one text if tokens mark word endings, at half the cost of encoding them separately."""
        text = pc.binary_join(make_list_array(np.array([len(words)]), words), " ")
        ids = (
            self._encode_whole(text).values.to_numpy()
            if self._ends_word.any()
            else np.zeros(0, np.uint32)
        )
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            make_list_array(np.diff(word_ends, prepend=-1), ids)
            if len(word_ends) == len(words)
            else self._encode_whole(words)
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
