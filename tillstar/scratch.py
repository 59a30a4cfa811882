"""Store intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.concurrency import run_concurrently
from tillstar.sources.files import OwnedFolder

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _run_folder(application_id: str, root: str) -> str:
    folder = OwnedFolder(SparkSession.active(), root, f"tillstar-{application_id}")
    folder.remove_on_exit()
    return folder.path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the application or enclosing scope ends."""
    folder = OwnedFolder(
        spark, _run_folder(spark.sparkContext.applicationId, shared_root(spark)), prefix
    )
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Save any data still needed elsewhere first."""
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` and read them back in ``session`` (by default their own) to truncate their lineage.

    Parquet is used rather than ``checkpoint()`` because it allows downstream column pruning and
    gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = session or rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [functools.partial(materialize, df) for df in dfs]
    )
