"""Split texts into overlapping *runs* so that identical byte windows always fall in runs with the same *anchor*.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of the n-grams it contains. It
depends only on the window's bytes, and adjacent windows usually share it. A run is the text covered by
consecutive windows with the same anchor. Every window belongs to exactly one run.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64_finalise,
    slice_by_cost,
)
from tillstar.llm.suffixes import GRAM_BYTES, encode_byte_grams, find_repeated_windows
from tillstar.llm.texts import byte_lengths, joined_bytes, text_slices

RUN_SCHEMA = "key binary, start bigint, anchor bigint, data binary"
SPAN_SCHEMA = "key binary, start bigint, end bigint"

_WINDOWS_PER_RUN = 256
_WINDOWS_PER_STEP = 1 << 20
_SORT_BATCH_BYTES = 1 << 17


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:], shift)
        width = width + shift
    return values


@dataclasses.dataclass(frozen=True)
class AnchorScheme:
    """A minimizer scheme with windows of ``window`` bytes and n-grams of ``gram`` bytes."""

    window: int
    gram: int

    def runs(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor of each run in a text, and the run offsets as window indices."""
        num_windows = max(len(data) - self.window + 1, 0)
        anchors, starts = [np.zeros(0, np.int64)], []
        for chunk_start in range(0, num_windows, _WINDOWS_PER_STEP):
            hashes = splitmix64_finalise(
                encode_byte_grams(
                    data[
                        chunk_start : chunk_start + _WINDOWS_PER_STEP + self.window - 1
                    ]
                )[: 1 - GRAM_BYTES]
            )
            hashes = _sliding_window_reduce(
                hashes,
                GRAM_BYTES,
                self.gram,
                lambda a, b, shift: a * (GOLDEN_RATIO_64 + 2 * shift) + b,
            )
            minimizers = _sliding_window_reduce(
                hashes, 1, self.window - self.gram + 1, lambda a, b, _: np.minimum(a, b)
            )
            offsets = find_run_offsets(minimizers)
            # If the minimizer slides out of the window but occurs again inside it, a run may contain duplicate windows.
            # Splitting the run once at that point makes its anchor occur more than once.
            if len(
                recurrences := np.flatnonzero(
                    hashes[: len(minimizers) - 1] == minimizers[1:]
                )
                + 1
            ):
                offsets = np.union1d(
                    offsets,
                    recurrences[
                        find_run_offsets(np.searchsorted(offsets, recurrences))[:-1]
                    ],
                )
            split_counts = -(-np.diff(offsets) // _WINDOWS_PER_RUN)
            run_starts = np.repeat(
                offsets[:-1], split_counts
            ) + _WINDOWS_PER_RUN * concat_ranges(0, split_counts)
            anchors.append(minimizers[run_starts].view(np.int64))
            starts.append(chunk_start + run_starts)
        return np.concatenate(anchors), np.concatenate([*starts, [num_windows]])

    def anchors(self, texts: pa.Array) -> pa.ListArray:
        """Return the anchors of each text's runs, in order."""
        anchors_per_text = [self.runs(data)[0] for data in texts.to_pylist()]
        return make_list_array(
            np.array([len(anchors) for anchors in anchors_per_text]),
            np.concatenate(anchors_per_text),
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the runs at the indices in ``numbers`` from each text's ``data``."""
        for batch in batches:
            for batch_slice in text_slices(batch["data"]):
                yield self._cut(batch[batch_slice])

    def _cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        starts, anchors, run_data = [], [], []
        for data, run_indices in zip(
            batch["data"].to_pylist(), batch["numbers"].to_numpy(zero_copy_only=False)
        ):
            all_anchors, offsets = self.runs(data)
            run_indices = np.sort(run_indices[run_indices < len(all_anchors)])
            starts.append(offsets[run_indices])
            anchors.append(all_anchors[run_indices])
            ends = offsets[run_indices + 1] + self.window - 1
            run_data += [
                data[start:end]
                for start, end in zip(starts[-1].tolist(), ends.tolist())
            ]
        keys = batch["key"].take(
            lengths_to_parent_indices(
                np.array([len(run_starts) for run_starts in starts])
            )
        )
        columns = [
            keys,
            np.concatenate(starts),
            np.concatenate(anchors),
            pa.array(run_data, pa.binary()),
        ]
        return pa.record_batch(columns, ["key", "start", "anchor", "data"])

    def repeated_spans(self, runs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the text spans covered by repeated windows. ``runs`` must contain every run for its anchors."""
        offsets = find_run_offsets(runs["anchor"].to_numpy())
        for anchor_slice in slice_by_cost(
            np.add.reduceat(byte_lengths(runs["data"]), offsets[:-1]), _SORT_BATCH_BYTES
        ):
            yield self._repeated_spans(
                runs[offsets[anchor_slice.start] : offsets[anchor_slice.stop]]
            )

    def _repeated_spans(self, runs: pa.RecordBatch) -> pa.RecordBatch:
        # Deduplicate runs so each is suffix-sorted only once; its suffixes then represent all of its copies.
        encoded = runs["data"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = byte_lengths(encoded.dictionary)
        offsets = lengths_to_offsets(lengths)
        is_duplicate_run = np.bincount(codes) > 1
        is_repeated = find_repeated_windows(
            joined_bytes(encoded.dictionary), lengths, self.window
        )
        is_repeated[
            concat_ranges(
                offsets[:-1][is_duplicate_run],
                lengths[is_duplicate_run] - self.window + 1,
            )
        ] = True

        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        span_offsets = np.searchsorted(starts, offsets)
        span_counts = np.diff(span_offsets)[codes]
        row_indices = lengths_to_parent_indices(span_counts)
        span_indices = concat_ranges(span_offsets[codes], span_counts)
        shifts = (runs["start"].to_numpy() - offsets[codes])[row_indices]
        columns = [
            runs["key"].take(row_indices),
            starts[span_indices] + shifts,
            ends[span_indices] + shifts + self.window - 1,
        ]
        return pa.record_batch(columns, ["key", "start", "end"])
