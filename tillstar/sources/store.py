"""Publish multiple Parquet tables atomically.

Spark has no multi-table transactions, so every write goes to a new folder and a small *release* manifest,
written last, lists the folders that make up each table. Readers use the latest manifest, so they never
see a partial commit, and earlier releases stay readable. Published data is never overwritten or deleted.
A store supports one writer at a time; a commit fails if another writer has committed first.
"""

from __future__ import annotations

import copy
import json
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.concurrency import run_concurrently
from tillstar.schema import Star
from tillstar.sources.files import Folder, OwnedFolder
from tillstar.sources.tables import write_table


def _partition_value(folder: str) -> str:
    return folder.partition("=")[2]


class Store:
    """A versioned collection of published tables under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.releases = Folder(spark, f"{self.path}/_releases")

    def versions(self, last: int | None = None) -> list[int]:
        """Return release versions in ascending order, optionally only the ``last`` N."""
        return [
            int(name.removesuffix(".json"))
            for name in self.releases.names(last=last)
            if name.endswith(".json")
        ]

    def release(self, version: int | None = None) -> Release:
        """Load the given release, defaulting to the latest. Version 0 is the empty store."""
        if version is None:
            version = max(self.versions(last=1), default=0)
        if version == 0:
            return Release(self, 0, tables={}, applied={})
        return Release(
            self, version, **json.loads(self.releases.read_text(f"{version:010}.json"))
        )

    def draft(self) -> Draft:
        """Start a draft of the next release, based on the latest one."""
        base = self.release()
        return Draft(
            self,
            base.version + 1,
            copy.deepcopy(base.tables),
            dict(base.applied),
            dict(base.counters),
        )


class Release:
    """A snapshot of a store's tables and the ``counters`` maintained by its writers."""

    def __init__(
        self,
        store: Store,
        version: int,
        tables: dict,
        applied: dict[str, int],
        counters: dict[str, int] | None = None,
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.applied = applied
        self.counters = counters or {}

    def folders(self, name: str) -> list[str]:
        """Return the table's folders, relative to the store root."""
        return self.tables[name]["folders"] if name in self.tables else []

    def scattered_parts(self, name: str, max_folders: int = 1) -> set[str]:
        """Return partitions with more than ``max_folders`` folders. An unpartitioned table has one partition, ``""``."""
        return {
            partition
            for partition, count in Counter(
                map(_partition_value, self.folders(name))
            ).items()
            if count > max_folders
        }

    def table(
        self,
        name: str,
        if_absent: StructType | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, or only the partitions in ``parts`` if it was written with ``split_by``.

        A missing table raises ``KeyError``, unless ``if_absent`` provides a schema for an empty DataFrame.
        """
        schema = (
            StructType.fromJson(self.tables[name]["schema"])
            if name in self.tables
            else if_absent
        )
        if schema is None:
            raise KeyError(
                f"{self.store.path} has no table {name} in release {self.version}"
            )
        selected_folders = [
            folder
            for folder in self.folders(name)
            if parts is None or _partition_value(folder) in parts
        ]
        return self._read(selected_folders, schema)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        spark = self.store.spark
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return spark.range(0).select(*null_columns).filter(F.lit(False))
        return spark.read.schema(schema).parquet(
            *(f"{self.store.path}/{folder}" for folder in folders)
        )

    def star(self) -> Star:
        """Read the four warehouse tables, which are empty until first published."""
        return Star.of(lambda table: self.table(table.name, if_absent=table.schema))

    def has_applied(self, source: str, sequence: int = 0) -> bool:
        """Return whether this release already includes the given delivery or micro-batch."""
        return self.applied.get(source, -1) >= sequence


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are hidden from other readers until :meth:`commit`.

    As a context manager, it deletes any uncommitted writes on exit.
    """

    def __init__(
        self,
        store: Store,
        version: int,
        tables: dict,
        applied: dict[str, int],
        counters: dict[str, int],
    ):
        super().__init__(store, version, tables, applied, counters)
        self._uncommitted: list[OwnedFolder] = []

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *error) -> None:
        for folder in self._uncommitted:
            folder.remove()

    def _write(
        self,
        name: str,
        rows: DataFrame,
        split_by: str | None,
        kept: list[str],
        large_partitions: Collection[str] = (),
    ) -> None:
        folder = OwnedFolder(
            self.store.spark, f"{self.store.path}/{name}", f"v{self.version}"
        )
        self._uncommitted.append(folder)
        skip_shuffle = (
            F.col(split_by).isin(*large_partitions) if large_partitions else None
        )
        write_table(rows, folder.path, [split_by] if split_by else [], skip_shuffle)
        new_folders = [f"{name}/{folder.name}"]
        if split_by:
            new_folders = [
                f"{name}/{folder.name}/{entry}"
                for entry in folder.names()
                if _partition_value(entry)
            ]
            rows = rows.drop(split_by)
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "folders": kept + new_folders,
        }

    def append(self, name: str, rows: DataFrame, split_by: str | None = None) -> None:
        """Append rows to a table. ``split_by`` names a partition column, whose values should be short labels."""
        self._write(name, rows, split_by, kept=self.folders(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table's entire contents with ``rows``."""
        self._write(name, rows, None, kept=[])

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        split_by: str,
        parts: Collection[str],
        large_partitions: Collection[str] = (),
    ) -> None:
        """Replace the partitions in ``parts`` with ``rows``, leaving the files of other partitions untouched.

        ``large_partitions`` are written without a shuffle, since each task holds enough of their rows for its own file.
        """
        retained_folders = [
            folder
            for folder in self.folders(name)
            if _partition_value(folder) not in parts
        ]
        self._write(name, rows, split_by, retained_folders, large_partitions)

    def merge_newest(self, name: str, count: int) -> None:
        """Compact the ``count`` most recently added folders into one."""
        folders = self.folders(name)
        recent_rows = self._read(
            folders[-count:], StructType.fromJson(self.tables[name]["schema"])
        )
        self._write(name, recent_rows.hint("rebalance"), None, kept=folders[:-count])

    def write_all(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Replace and append to multiple tables concurrently."""
        writes = [
            partial(self.replace, name, rows) for name, rows in (replace or {}).items()
        ]
        writes += [
            partial(self.append, name, rows) for name, rows in (append or {}).items()
        ]
        run_concurrently(self.store.spark, writes)

    def commit(self, source: str | None = None, sequence: int = 0) -> Release:
        """Publish all writes atomically, recording their source delivery or micro-batch."""
        if source is not None:
            self.applied[source] = sequence
        # Disable cleanup first: readers may be using these folders even if the manifest write reports a failure.
        self._uncommitted = []
        manifest = {
            "tables": self.tables,
            "applied": self.applied,
            "counters": self.counters,
        }
        self.store.releases.write_new_text(
            f"{self.version:010}.json", json.dumps(manifest)
        )
        return Release(self.store, self.version, **manifest)
