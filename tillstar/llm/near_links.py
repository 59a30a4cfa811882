"""Find near duplicates in a *tile*, a bounded set of texts sharing an LSH band: prefilter by sketch, then verify."""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_cost,
)
from tillstar.llm.probminhash import (
    probability_jaccard,
    compute_sketches,
    extract_weighted_shingles,
)
from tillstar.llm.texts import SLICE_BYTES, byte_lengths, joined_bytes, text_slices

# A tile compares two blocks of a bucket with each other, or one block with itself.
TILE_KEYS = ("bucket", "low_block", "high_block")
_TILE_SCHEMA = ", ".join(f"{key} bigint" for key in TILE_KEYS)
CANDIDATE_SCHEMA = f"{_TILE_SCHEMA}, node bigint, slot bigint, partners array<int>, agreements array<smallint>"
LINK_SCHEMA = "a bigint, b bigint"

_PREFILTER_FALSE_NEGATIVE_RATE = 1e-7
_PAIRS_PER_STEP = 1 << 13


@dataclasses.dataclass(frozen=True)
class LshConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    With the defaults, the probability that two texts share no band is 6e-5 at the threshold and 3e-11 at a
    similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching registers to pass the prefilter, for a false negative rate of at most 1e-7."""
        n, p = self.registers, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            cdf <= _PREFILTER_FALSE_NEGATIVE_RATE
            for cdf in itertools.accumulate(binomial_pmf)
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        rows = compute_sketches(
            extract_weighted_shingles(texts, self.shingle_words), self.registers
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    def screen(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the tile rows whose sketch is similar to one in another ``group``, listing their preceding matches.

        A pair is emitted only for its first matching band, so that it is verified once.
        """
        sketches = joined_bytes(tiles["sketch"]).reshape(-1, self.registers)
        groups, bands, blocks = (
            tiles[name].to_numpy() for name in ("group", "band", "block")
        )
        offsets = _tile_offsets(tiles)
        tile_starts = np.repeat(offsets[:-1], np.diff(offsets))
        slots = np.arange(len(tiles)) - tile_starts
        low_cumsum = lengths_to_offsets(blocks == tiles["low_block"].to_numpy())
        # Rows are sorted by block, so the rows to compare against form a prefix of the tile.
        counts = np.where(
            blocks == tiles["high_block"].to_numpy(),
            low_cumsum[:-1] - low_cumsum[tile_starts],
            0,
        )

        min_matches, results = self.least_agreement, []
        for chunk in slice_by_cost(counts, _PAIRS_PER_STEP):
            left = chunk.start + lengths_to_parent_indices(counts[chunk])
            right = concat_ranges(tile_starts[chunk], counts[chunk])
            is_cross_group = groups[left] != groups[right]
            left = left[is_cross_group]
            right = right[is_cross_group]
            register_matches = sketches.take(left, axis=0) == sketches.take(
                right, axis=0
            )
            match_counts = register_matches.sum(axis=1, dtype=np.int16)
            selected = np.flatnonzero(match_counts >= min_matches)
            shared_bands = (
                register_matches[selected]
                .reshape(-1, self.bands, self.band_registers)
                .all(axis=2)
            )
            selected = selected[shared_bands.argmax(axis=1) == bands[left[selected]]]
            results.append(
                (
                    left[selected].astype(np.int32),
                    right[selected].astype(np.int32),
                    match_counts[selected],
                )
            )

        left, right, match_counts = map(np.concatenate, zip(*results))
        counts = np.bincount(left, minlength=len(tiles))
        candidates = {
            **{name: tiles[name] for name in (*TILE_KEYS, "node")},
            "slot": slots,
            "partners": make_list_array(counts, slots[right].astype(np.int32)),
            "agreements": make_list_array(counts, match_counts),
        }
        yield pa.record_batch(candidates).filter(
            counts + np.bincount(right, minlength=len(tiles)) > 0
        )

    def verify(self, candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each tile's spanning forest over the candidate pairs that meet the similarity threshold."""
        offsets = _tile_offsets(candidates)
        for tiles in slice_by_cost(
            np.add.reduceat(byte_lengths(candidates["text"]), offsets[:-1]), SLICE_BYTES
        ):
            yield self._spanning_links(
                candidates[offsets[tiles.start] : offsets[tiles.stop]]
            )

    def _spanning_links(self, candidates: pa.RecordBatch) -> pa.RecordBatch:
        texts = candidates["text"]
        chunks = (
            extract_weighted_shingles(texts[chunk], self.shingle_words).by_text()
            for chunk in text_slices(texts)
        )
        shingles = list(itertools.chain(*chunks))
        tile_prefixes = (
            lengths_to_parent_indices(np.diff(_tile_offsets(candidates))) << 32
        )
        left = lengths_to_parent_indices(
            candidates["partners"].value_lengths().to_numpy()
        )
        right_keys = tile_prefixes[left] | candidates["partners"].flatten().to_numpy()
        pairs = np.column_stack(
            [
                left,
                np.searchsorted(
                    tile_prefixes | candidates["slot"].to_numpy(), right_keys
                ),
            ]
        )
        # Check the most similar pairs first, so that most later pairs are already connected and can be skipped.
        pairs = pairs[
            np.argsort(-candidates["agreements"].flatten().to_numpy(), kind="stable")
        ]

        labels, edges = np.arange(len(candidates)), []
        for start in range(0, len(pairs), _PAIRS_PER_STEP):
            batch = pairs[start : start + _PAIRS_PER_STEP]
            for a, b in batch[labels[batch[:, 0]] != labels[batch[:, 1]]].tolist():
                if (
                    labels[a] != labels[b]
                    and probability_jaccard(shingles[a], shingles[b])
                    > self.threshold - 1e-9
                ):
                    labels[labels == labels[a]] = labels[b]
                    edges.append((a, b))
        endpoints = candidates["node"].to_numpy()[
            np.array(edges, np.int64).reshape(-1, 2)
        ]
        return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(*(batch[key].to_numpy() for key in TILE_KEYS))
