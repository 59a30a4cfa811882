"""Helpers for running corpus pipeline steps on Spark with bounded memory and disk usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import find_run_offsets
from tillstar.llm.texts import SLICE_BYTES, text_slices
from tillstar.operators.joins import repartition_for_fanout
from tillstar.scratch import materialize, scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in shared scratch storage and delete their shuffle files, which can be corpus-sized."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialise_step(
    spark: SparkSession, label: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``step``, materialise its result and delete its intermediate tables."""
    path = scratch_path(spark, label)
    with scratch_scope():
        result_df = step()
        with _shuffle_cleanup_enabled(spark):
            result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text by applying ``func`` to slices of about ``slice_bytes``. Texts must not be null."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(text)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the non-null integer ``keys`` and then by ``order_by``.

    Unlike ``applyInArrow``, which makes one call per group, this scales to millions of tiny groups. The caller must
    bound the group size.
    """

    def apply_to_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_run_offsets(
                *(batch[key].to_numpy() for key in keys)
            )[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield from func(batch[:last_group_start])
        for batch in pending:
            yield from func(batch)

    return (
        repartition_for_fanout(rows, *keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply_to_complete_groups, schema)
    )
