"""NumPy helpers for ragged arrays: variable-length sequences stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices that each total at most ``max_cost``. An item over the limit gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def make_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from sequence lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
