"""Encode batches of texts as integer arrays, so that tasks can use vectorised operations instead of Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalise,
    slice_by_cost,
)

SLICE_BYTES = 2 << 20
# Working memory overhead per text; this limits the number of very short texts in a slice.
_BYTES_PER_TEXT = 1024


class TextParts(NamedTuple):
    """Dictionary-encoded words or lines: those of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def only(self, mask: np.ndarray) -> TextParts:
        """Filter the parts using a boolean mask over ``distinct``."""
        part_mask = mask[self.codes]
        return TextParts(
            self.distinct.filter(mask),
            lengths_to_offsets(mask)[self.codes[part_mask]],
            lengths_to_offsets(part_mask)[self.offsets],
        )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into consecutive slices of whole texts, about ``slice_bytes`` bytes each."""
    return slice_by_cost(byte_lengths(texts) + _BYTES_PER_TEXT, slice_bytes)


def _non_empty_parts(lists: pa.ListArray) -> TextParts:
    encoded = lists.flatten().dictionary_encode()
    parts = TextParts(
        encoded.dictionary, encoded.indices.to_numpy(), lists.offsets.to_numpy()
    )
    return parts.only(byte_lengths(parts.distinct) > 0)


def split_words(texts: pa.Array) -> TextParts:
    """Split each text into words on ASCII whitespace."""
    return _non_empty_parts(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextParts:
    """Split each text into non-empty lines."""
    return _non_empty_parts(pc.split_pattern(texts, "\n"))


def joined_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all texts."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the number of code points in each text."""
    utf32_bytes = joined_bytes(texts).tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()


def classify_code_points(
    points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return the class of each code point, calling ``classify`` once per distinct character."""
    counts = np.bincount(points)
    classes = np.zeros(len(counts), np.uint8)
    classes[counts > 0] = [classify(chr(point)) for point in np.flatnonzero(counts)]
    return classes[points]


def hash_parts(parts: TextParts) -> np.ndarray:
    """Compute a 64-bit hash of each part that is stable across batches."""
    lengths = byte_lengths(parts.distinct)
    bytes_with_position = concat_ranges(1, lengths).astype(np.uint64) << np.uint64(
        8
    ) | joined_bytes(parts.distinct)
    sums = np.add.reduceat(
        splitmix64_finalise(bytes_with_position * GOLDEN_RATIO_64),
        lengths_to_offsets(lengths)[:-1],
    )
    return splitmix64_finalise(sums)[parts.codes]
