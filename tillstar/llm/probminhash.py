"""Weighted word shingles, their probability Jaccard similarity, and the ProbMinHash sketches that estimate it.

Each shingle generates arrivals at random registers, following a Poisson process whose rate is its weight, and
each register keeps the shingle with the minimum arrival time. The probability that two texts match in a register
equals their probability Jaccard similarity (Ertl, "ProbMinHash", 2020). Sampling for a shingle stops early once
its arrival time exceeds every register minimum of its text, so most shingles of a long text need only one draw.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64_finalise,
)
from tillstar.llm.texts import hash_parts, split_words


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (self.hashes[start:end], self.weights[start:end])
            for start, end in itertools.pairwise(self.offsets)
        ]


def extract_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract shingles of ``width`` lower-cased words. A shorter text, even an empty one, yields a single shingle.

    Each shingle has weight ``1 + ln(occurrences)``, so that a frequently repeated phrase does not dominate.
    """
    words = split_words(pc.utf8_lower(texts))
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = hash_parts(words)
    rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(words.counts - width + 1, 1)
    hashes = splitmix64_finalise(rolling_hashes[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets):
        hashes[start:end].sort()
    run_offsets = find_run_offsets(hashes, lengths_to_parent_indices(counts))
    return Shingles(
        hashes[run_offsets[:-1]],
        1 + np.log(np.diff(run_offsets)),
        np.searchsorted(run_offsets, offsets),
    )


def compute_sketches(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one sketch per text, with a one-byte fingerprint of the earliest-arriving shingle in each register."""
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    register_hashes = np.zeros(num_texts * num_registers, np.uint64)
    text_indices, hashes, rates = (
        lengths_to_parent_indices(np.diff(shingles.offsets)),
        shingles.hashes,
        shingles.weights,
    )
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )[:, None]
        random_bits = splitmix64_finalise(hashes + GOLDEN_RATIO_64 * draw_indices)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40
        times = last_times - np.log(uniform).cumsum(axis=0) / rates
        slots = text_indices * num_registers + (
            (random_bits & np.uint64(0xFFFFFF)).view(np.int64) * num_registers >> 24
        )

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slots])
        register_hashes[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        is_active = (
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        text_indices, hashes, rates, last_times = (
            array[is_active] for array in (text_indices, hashes, rates, times[-1])
        )
        num_draws += len(draw_indices)
    return splitmix64_finalise(
        register_hashes.reshape(num_texts, num_registers)
        + np.arange(num_registers, dtype=np.uint64)
    ).astype(np.uint8)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity: the sum over common shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    With the shingles sorted by ``x / y``, the maximum is the ``y`` term for ``j < i`` and the ``x`` term otherwise.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_indices = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_common = right_hashes[right_indices] == left_hashes
    x = left_weights[is_common]
    y = right_weights[right_indices[is_common]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sums = left_weights.sum() - x.cumsum() + x
    y_prefix_sums = right_weights.sum() - y.sum() + y.cumsum() - y
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())
