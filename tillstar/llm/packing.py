"""Pack documents into fixed-length training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of bounded size, so
that a dominant source or duplicate cluster is spread across all shards. Each shard is packed independently,
longest piece first (Ding et al., "Fewer truncations improve language modeling", 2024).
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import (
    chunk_copies,
    doc_id,
    expand_copies,
    text_bytes,
    word_count,
)
from tillstar.llm.steps import store
from tillstar.operators.joins import repartition_for_fanout

_LARGE_CLUSTER_PIECES = 16
_PIECE_SCHEMA = "doc_id bigint, copy bigint, source string, cluster bigint, start bigint, length bigint"


class PackingItem(NamedTuple):
    """A piece to pack: its length, plus bitmasks of its source, cluster and conflicting sources (``rivals``)."""

    length: int
    source: int
    cluster: int
    rivals: int = 0


class Bin(NamedTuple):
    """A sequence being packed, with bitmasks of its sources and clusters. Bins sort by remaining capacity."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0

    def admits(self, item: PackingItem, most_sources: float) -> bool:
        conflict = self.clusters & item.cluster or self.sources & item.rivals
        return not conflict and (self.sources | item.source).bit_count() <= most_sources

    def holding(self, item: PackingItem) -> Bin:
        return Bin(
            self.room - item.length,
            self.number,
            self.sources | item.source,
            self.clusters | item.cluster,
        )


def pack_best_fit(
    items: Sequence[PackingItem], capacity: int, most_sources: float = math.inf
) -> Iterator[tuple[int, int]]:
    """Assign each item, in order, to the fullest compatible bin that fits it, and yield the bin number and offset."""
    bins: list[Bin] = []
    bin_numbers = itertools.count()
    for cluster, run in itertools.groupby(items, lambda item: item.cluster):
        # A bin takes only one item per cluster, so set used bins aside until the run ends to avoid rescanning them.
        used_bins: list[Bin] = []
        for item in run:
            candidates = range(bisect.bisect_left(bins, (item.length,)), len(bins))
            best_index = next(
                (i for i in candidates if bins[i].admits(item, most_sources)), None
            )
            best_bin = (
                Bin(capacity, next(bin_numbers))
                if best_index is None
                else bins.pop(best_index)
            )
            yield best_bin.number, capacity - best_bin.room
            bisect.insort(used_bins if cluster else bins, best_bin.holding(item))
        for used_bin in used_bins:
            bisect.insort(bins, used_bin)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    size: Column | None = None,
    cluster: Column | None = None,
    most_sources: float = 4,
    keep_apart: Sequence[tuple[str | None, str | None]] = (),
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Pack all of ``docs`` into bins of ``capacity``, measured in words or in the units of the ``size`` column.

    A bin never contains two pieces from the same duplicate ``cluster`` (an integer column; by default, a hash of
    the text), more than ``most_sources`` distinct ``source`` values, or both sources of a pair in ``keep_apart``.

    Returns one row per piece: ``doc_id``, ``copy`` (zero-based index among duplicate rows), ``source``,
    ``cluster``, ``start`` and ``length`` in the document, ``bin_id`` and ``bin_offset``. A null or empty text
    produces one zero-length piece with no bin. Null is treated as a regular source, a null cluster never conflicts,
    and ids may be null. Ties between equally full bins go to the oldest. The result is independent of row order.
    """
    size = word_count() if size is None else size.cast("bigint")
    cluster = F.xxhash64(text_bytes()) if cluster is None else cluster.cast("bigint")
    keys = (
        doc_id(),
        F.col("source").cast("string"),
        cluster.alias("cluster"),
        F.greatest(size, F.lit(0)).alias("size"),
    )
    sizes = store(
        docs.select(*keys)
        .groupBy("doc_id", "source", "cluster", "size")
        .agg(F.count("*").alias("copies"))
    )
    num_pieces = sizes.agg(
        F.sum(F.col("copies") * F.ceil(F.greatest("size", F.lit(1)) / capacity))
    ).first()[0]
    num_shards = math.ceil((num_pieces or 1) / pieces_per_shard)

    pieces = (
        expand_copies(
            repartition_for_fanout(
                chunk_copies(sizes), "doc_id", "cluster", "first_copy"
            )
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity)
                )
            ),
        )
        .selectExpr(
            "doc_id",
            "copy",
            "source",
            "cluster",
            "start",
            f"least(size - start, {capacity}) AS length",
        )
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, most_sources, keep_apart)

    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(num_shards))
    )
    schema = f"{_PIECE_SCHEMA}, bin_id bigint, bin_offset bigint"
    return (
        repartition_for_fanout(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(pack, schema)
    )


def _pack_shard(
    shard: pa.Table, capacity: int, most_sources: float, keep_apart: Sequence[tuple]
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("cluster", "source", "doc_id", "copy", "start")
    ]
    shard = shard.sort_by([("length", "descending"), *tie_breakers])
    # Large clusters need one bin per piece anyway, so pack them first and let the other pieces fill those bins.
    cluster_ids, counts = pc.value_counts(shard["cluster"].drop_null()).flatten()
    large_clusters = cluster_ids.filter(counts.to_numpy() >= _LARGE_CLUSTER_PIECES)
    shard = shard.take(
        pc.sort_indices(pc.invert(pc.is_in(shard["cluster"], large_clusters)))
    )
    lengths, sources, clusters = (
        shard[name].to_pylist() for name in ("length", "source", "cluster")
    )
    source_bits = _assign_bitmasks(sources)
    cluster_bits = _assign_bitmasks(clusters) | {None: 0}
    conflict_bits = dict.fromkeys(source_bits, 0)
    for pair in keep_apart:
        for source, other_source in itertools.permutations(pair):
            conflict_bits[source] = conflict_bits.get(source, 0) | source_bits.get(
                other_source, 0
            )

    items = [
        PackingItem(
            length, source_bits[source], cluster_bits[cluster], conflict_bits[source]
        )
        for length, source, cluster in zip(lengths, sources, clusters)
        if length
    ]
    bin_numbers, offsets = (
        np.array(list(pack_best_fit(items, capacity, most_sources)), np.int64)
        .reshape(-1, 2)
        .T
    )
    bin_ids = shard["shard"][0].as_py() << 32 | bin_numbers
    padding = pa.nulls(len(shard) - len(items), pa.int64())
    packed = shard.drop_columns("shard").append_column("bin_id", [bin_ids, padding])
    return packed.append_column("bin_offset", [offsets, padding])


def _assign_bitmasks(values: list) -> dict:
    return {value: 1 << i for i, value in enumerate(dict.fromkeys(values))}
