"""Exact deduplication against a persistent index of the digests of all texts seen so far."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import fetch_documents, select_with_identifiers
from tillstar.llm.steps import store
from tillstar.operators.joins import Lookup, look_up
from tillstar.sources.files import Folder

_BUCKET_COUNT_FILE = "buckets"


class DigestIndex:
    """A file-backed index with one row per distinct text: its SHA-256 and the id of its canonical document.

    Rows are bucketed and sorted by digest, so a new batch can be sort-merge joined without shuffling the
    index. ``buckets`` only applies when the index is created, and defaults to the session's shuffle partitions.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        if _BUCKET_COUNT_FILE not in self._folder.names():
            self._folder.create("digests")
            buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            self._folder.write_new_text(_BUCKET_COUNT_FILE, str(buckets))
        self.buckets = int(self._folder.read_text(_BUCKET_COUNT_FILE))

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark only supports bucketing through the catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
            folder=f"{self._folder.qualified_path}/digests",
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append new digests to the index and flag each input row as kept or duplicate.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text), ``kept`` and
        ``text_sha256``. Texts are compared in full without normalisation, and null is treated as empty. An indexed
        text retains its canonical document; otherwise the largest ``doc_id`` is kept, with null sorting lowest.
        Only one of several identical rows is kept. The operation is idempotent: retrying a batch, e.g. after a
        failure, returns the same result and appends no duplicates. An empty batch returns no rows.
        """
        doc_keys = store(select_with_identifiers(docs))
        digest_groups = store(
            doc_keys.groupBy("digest").agg(
                F.max(F.struct("doc_id", "row")).alias("best"),
                F.count("*").alias("group_size"),
            )
        )
        with self.as_table() as table_name:
            new_digests = digest_groups.join(
                self._spark.table(table_name).hint("merge"), "digest", "left_anti"
            )
            new_digests.select("digest", "best.doc_id").repartition(
                self.buckets, "digest"
            ).write.insertInto(table_name)
            # Most texts occur once and are their own canonical document, so only duplicates need a lookup.
            duplicate_groups = store(
                digest_groups.join(
                    self._spark.table(table_name).hint("merge"), "digest"
                )
                .filter("group_size > 1 OR NOT keep_id <=> best.doc_id")
                .selectExpr(
                    "digest",
                    "keep_id",
                    "group_size",
                    "if(keep_id <=> best.doc_id, best.row, -1) AS keep_row",
                )
            )
        return look_up(
            doc_keys, Lookup(duplicate_groups, ["digest"], "left"), spread_by="row"
        ).selectExpr(
            "doc_id",
            "if(keep_row IS NULL, doc_id, keep_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keep_row = row, true) AS kept",
            "lower(hex(digest)) AS text_sha256",
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the rows that :meth:`DigestIndex.add` keeps, with all their columns."""
    kept_keys = (
        index.add(docs)
        .filter("kept")
        .select("doc_id", F.unhex("text_sha256").alias("digest"))
    )
    return fetch_documents(docs, kept_keys).select("document.*")
