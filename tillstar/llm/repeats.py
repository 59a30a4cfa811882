"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned by anchor, which
co-locates equal windows (see :mod:`tillstar.llm.anchors`). A unique anchor cannot belong to a repeat, so only
the text around shared anchors is sorted. Each task sorts the suffixes of its anchors by bucket-pointer refinement
(:mod:`tillstar.llm.suffixes`). Hashes are only used for partitioning; repeats are confirmed by comparing bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.anchors import RUN_SCHEMA, SPAN_SCHEMA, AnchorScheme
from tillstar.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    make_struct_array,
)
from tillstar.llm.documents import doc_id, text_bytes
from tillstar.llm.steps import map_groups, map_texts, store
from tillstar.llm.suffixes import GRAM_BYTES
from tillstar.llm.texts import byte_lengths, joined_bytes
from tillstar.operators.joins import Lookup, look_up

_EXCISED_TYPE = "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>"


def remove_repeats(
    docs: DataFrame, window: int = 200, runs_per_anchor: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs elsewhere in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``end`` of each maximal removed range) and ``kept``
    (the remaining bytes) for every row. Texts are treated as UTF-8, and null as empty. Substrings never cross document
    boundaries, but may overlap or repeat within a document. All occurrences are removed, so duplicate rows lose their
    whole text unless it is shorter than the window. Ids may be null or non-unique. ``runs_per_anchor`` bounds the
    data that one task holds in memory, and does not affect the result.
    """
    if window < GRAM_BYTES:
        raise ValueError(f"a window has at least {GRAM_BYTES} bytes")
    texts = docs.select(doc_id(), text_bytes().alias("data"))
    texts = texts.withColumn(
        "key",
        _hash_key(F.concat(F.format_string("%d:", "doc_id").cast("binary"), "data")),
    )
    scheme = AnchorScheme(window, gram=max(window // 3, GRAM_BYTES))
    spans = _repeated_spans(texts.select("key", "data"), scheme, runs_per_anchor)
    spans_by_text = store(
        spans.groupBy("key").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )
    deduplicated = F.arrow_udf(_remove_spans, _EXCISED_TYPE)("data", "spans").alias(
        "excised"
    )
    return (
        texts.join(spans_by_text, "key", "left")
        .select(
            "doc_id", F.length("data").cast("bigint").alias("n_bytes"), deduplicated
        )
        .select("doc_id", "n_bytes", "excised.*")
    )


def _hash_key(data: Column | str) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def _repeated_spans(
    texts: DataFrame, scheme: AnchorScheme, runs_per_anchor: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of possibly overlapping spans that together cover all repeated windows."""
    runs, hot_anchors = _find_runs_with_shared_anchors(texts, scheme, runs_per_anchor)
    if hot_anchors.isEmpty():
        return _find_repeated_spans(runs, scheme)

    # Handle skew: a hot anchor, such as one in boilerplate, has too many runs for one task. Duplicate runs are counted
    # instead of collected, and the distinct runs are repartitioned using whole windows as anchors.
    runs = store(
        runs.join(hot_anchors.withColumn("crowded", F.lit(True)), "anchor", "left")
    )
    hot_runs = runs.filter("crowded").withColumn("run", _hash_key("data"))
    distinct_runs = (
        hot_runs.groupBy("run", "anchor", "data")
        .count()
        .selectExpr(
            "run AS key",
            "0L AS start",
            "anchor",
            "explode(array_repeat(data, if(count > 1, 2, 1))) AS data",
        )
    )
    if scheme.gram < scheme.window:
        run_spans = _repeated_spans(
            store(distinct_runs),
            AnchorScheme(scheme.window, scheme.window),
            runs_per_anchor,
        )
    else:
        run_spans = _find_repeated_spans(distinct_runs, scheme)
    span_lookup = Lookup(
        store(_merge_spans(run_spans).toDF("run", "start_in_run", "end_in_run")),
        ["run"],
    )
    hot_spans = look_up(
        hot_runs.select("key", "start", "run"),
        span_lookup,
        spread_by=F.struct("key", "start"),
    )
    return _find_repeated_spans(
        runs.filter("crowded IS NULL").drop("crowded"), scheme
    ).union(hot_spans.selectExpr("key", "start + start_in_run", "start + end_in_run"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each run's overlapping or adjacent spans, so each occurrence joins to a row per passage, not per window."""
    run_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("opens").over(run_window))
        .groupBy("key", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _find_runs_with_shared_anchors(
    texts: DataFrame, scheme: AnchorScheme, max_runs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the runs whose anchor occurs more than once, and the anchors that occur more than ``max_runs`` times."""
    # A collision on this 64-bit hash is harmless: the affected texts only emit a few extra runs.
    hashed_texts = texts.select(F.xxhash64("key").alias("name"), "key", "data")
    anchors = map_texts(F.col("data"), scheme.anchors, "array<bigint>").alias("anchors")
    occurrences = store(hashed_texts.select("name", anchors)).select(
        "name", F.posexplode("anchors").alias("number", "anchor")
    )
    shared_anchors = store(occurrences.groupBy("anchor").count().filter("count > 1"))
    candidates = look_up(
        occurrences,
        Lookup(shared_anchors.select("anchor"), ["anchor"]),
        spread_by=F.struct("name", "number"),
    )
    run_indices = store(
        candidates.groupBy("name").agg(F.collect_set("number").alias("numbers"))
    )
    runs = hashed_texts.join(run_indices, "name").mapInArrow(scheme.cut, RUN_SCHEMA)
    return runs, shared_anchors.filter(F.col("count") > max_runs).select("anchor")


def _find_repeated_spans(runs: DataFrame, scheme: AnchorScheme) -> DataFrame:
    return map_groups(runs, ["anchor"], scheme.repeated_spans, SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text. The spans must be sorted."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    text_indices = lengths_to_parent_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + offsets[text_indices] for field in spans.flatten().flatten()
    )
    running_max_end = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > running_max_end[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices, starts, ends = (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        running_max_end[is_boundary[1:]],
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    kept_bytes = joined_bytes(texts)[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_offsets = offsets - lengths_to_offsets(
        np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    )
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    merged_spans = make_struct_array(
        start=starts - offsets[text_indices], end=ends - offsets[text_indices]
    )
    return make_struct_array(
        spans=make_list_array(
            np.bincount(text_indices, minlength=len(texts)), merged_spans
        ),
        kept=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
    )
