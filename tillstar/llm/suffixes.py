"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), and repeated substring detection."""

from __future__ import annotations

import numpy as np

from tillstar.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_cost,
)

GRAM_BYTES = 8
_SUFFIXES_PER_STEP = 1 << 15


def encode_byte_grams(data: bytes | np.ndarray) -> np.ndarray:
    """Encode the ``GRAM_BYTES`` bytes at each position, zero-padded, as an integer that preserves their sort order."""
    return np.ndarray(
        len(data), ">u8", bytes(data) + bytes(GRAM_BYTES), strides=1
    ).astype(np.uint64)


def build_suffix_array(grams: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of a text, sorted by at least the first ``depth`` bytes of their suffixes.

    Suffixes are initially bucketed by their first gram, and each has a pointer to its bucket. A bucket whose suffixes
    share an ``offset``-byte prefix is refined by sorting on the pointers ``offset`` positions later, which doubles its
    depth. Pointers are updated after each chunk of buckets, so later chunks benefit from earlier refinements.
    """
    suffixes = np.argsort(grams).astype(np.int32)
    # A pointer is its bucket's start plus ``depth``. Past the end they decrease to 0, so shorter suffixes sort first.
    pointers = np.arange(len(grams) + depth, dtype=np.int32)[::-1].copy()

    def split_buckets(
        indices: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Create a bucket for each run of equal keys; return the starts and sizes of those with multiple suffixes."""
        run_offsets = find_run_offsets(keys)
        starts = indices[run_offsets[:-1]]
        sizes = np.diff(run_offsets)
        pointers[suffixes[indices]] = np.repeat(starts + depth, sizes)
        return starts[sizes > 1], sizes[sizes > 1]

    def refine_buckets(starts: np.ndarray, sizes: np.ndarray, offset: int) -> None:
        if offset >= depth or not len(starts):
            return
        unsorted_buckets = []
        for chunk in slice_by_cost(sizes, _SUFFIXES_PER_STEP):
            indices = concat_ranges(starts[chunk], sizes[chunk])
            chunk_suffixes = suffixes[indices]
            keys = (
                lengths_to_parent_indices(sizes[chunk]) << 32
                | pointers[chunk_suffixes + offset]
            )
            order = np.argsort(keys)
            suffixes[indices] = chunk_suffixes[order]
            unsorted_buckets.append(split_buckets(indices, keys[order]))
        refine_buckets(*map(np.concatenate, zip(*unsorted_buckets)), 2 * offset)

    refine_buckets(*split_buckets(np.arange(len(grams)), grams[suffixes]), GRAM_BYTES)
    return suffixes


def find_repeated_windows(
    data: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions in concatenated texts where a repeated ``window``-byte substring starts.

    Windows never cross text boundaries. Equal windows are adjacent in the suffix array.
    """
    grams = encode_byte_grams(data)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concat_ranges(
            lengths_to_offsets(lengths)[:-1], np.maximum(lengths - window + 1, 0)
        )
    ] = True
    suffixes = build_suffix_array(grams, window)
    suffixes = suffixes[is_window_start[suffixes]]

    left_starts = suffixes[:-1]
    right_starts = suffixes[1:]
    for offset in [window - GRAM_BYTES, *range(0, window - GRAM_BYTES, GRAM_BYTES)]:
        is_match = grams[left_starts + offset] == grams[right_starts + offset]
        left_starts = left_starts[is_match]
        right_starts = right_starts[is_match]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left_starts] = is_repeated[right_starts] = True
    return is_repeated
