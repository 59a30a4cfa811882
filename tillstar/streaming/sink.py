"""Apply each micro-batch to a store exactly once, and deduplicate rows over the lifetime of a stream."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import sum_columns
from tillstar.operators.cleaning import OPTIONAL_FIELDS
from tillstar.schema import FEED_FIELDS
from tillstar.scratch import scratch_scope
from tillstar.sources.store import Draft, Store

# Deduplication state grows with the stream, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra lookup per sale.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
FOLDERS_PER_MERGE = 16
_start_lock = threading.Lock()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    **trigger,
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` with a draft of the store for each micro-batch.

    The batch ID is committed atomically with the batch's writes, so a batch replayed after a crash is
    detected and a failed batch leaves no partial output visible. ``process_batch`` must consume
    the entire batch for Spark to commit the streaming state.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a one-minute processing-time trigger.
    """
    spark = store.spark

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batches from a fresh checkpoint are not mistaken for replays.
        source = (
            f"{name}:{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        with scratch_scope(), store.draft() as draft:
            if draft.has_applied(source, batch_id):
                batch.write.format("noop").mode("append").save()
            else:
                process_batch(draft, batch)
                draft.commit(source, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    with _start_lock, _with_default_settings(spark, STATE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{store.path}/_checkpoints/{name}"
        ).start()


def deduplicate_stream(
    sales: DataFrame, fields: Sequence[str] = FEED_FIELDS
) -> DataFrame:
    """Deduplicate a stream of valid sales, emitting ``row_no`` and ``fields`` in the batch where each first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a sale resent millions
    of times doesn't cause skew. The state holds only the selected fields and a 128-bit digest of all twelve.
    ``current_timestamp`` is constant within a batch, including when the batch is replayed.
    """
    # Spark's hash skips nulls, so fill them to distinguish the same value in adjacent columns.
    hash_inputs = [
        F.coalesce(name, F.lit("")) if name in OPTIONAL_FIELDS else name
        for name in FEED_FIELDS
    ]
    digest_columns = (
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in (1, 2)
    )
    return (
        sales.withColumn("batch_time", F.current_timestamp())
        .groupBy(*digest_columns, *fields)
        .agg(
            F.min("row_no").alias("row_no"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("row_no", *fields)
    )


def append_batch(draft: Draft, table: str, rows: DataFrame) -> None:
    """Append a batch to a table, using tiered compaction to keep the folder count logarithmic in the batch count.

    Every ``FOLDERS_PER_MERGE`` folders in one tier are merged into a single folder in the next.
    """
    draft.append(table, rows)
    batch_count = draft.counters[f"{table} batches"] = (
        draft.counters.get(f"{table} batches", 0) + 1
    )
    while (
        batch_count % FOLDERS_PER_MERGE == 0
        and len(draft.folders(table)) >= FOLDERS_PER_MERGE
    ):
        draft.merge_newest(table, FOLDERS_PER_MERGE)
        batch_count //= FOLDERS_PER_MERGE


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *sum_columns(*(name for name in rows.columns if name not in keys))
    )


def add_to_totals(
    draft: Draft, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored totals plus ``deltas``, whose non-key columns are treated as measures."""
    existing = draft.table(table, if_absent=deltas.schema).select(*deltas.columns)
    return sum_by_key(existing.unionByName(deltas), keys)
