"""Tests for atomic multi-table commits and the shared scratch directory."""

import os
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import collect_sorted_values
from tillstar.concurrency import run_concurrently
from tillstar.scratch import materialize, scratch_path, scratch_scope, shared_root


def test_writes_are_invisible_until_commit_and_old_versions_remain_readable(
    spark, store
):
    with store.draft() as draft:
        draft.write_all(replace={"a": spark.range(2), "b": spark.range(1)})
        assert collect_sorted_values(draft.table("a"), "id") == [0, 1]
        with pytest.raises(KeyError):
            store.release().table("a")
        draft.commit()
    with store.draft() as draft:
        draft.write_all(
            replace={"a": spark.range(5, 6)}, append={"b": spark.range(7, 8)}
        )
        draft.commit("delivery")
    assert [
        collect_sorted_values(store.release().table(name), "id") for name in "ab"
    ] == [[5], [0, 7]]
    assert [
        collect_sorted_values(store.release(1).table(name), "id") for name in "ab"
    ] == [[0, 1], [0]]
    assert store.release().has_applied("delivery") and not store.release(1).has_applied(
        "delivery"
    )


def test_failed_transaction_leaves_no_versions_or_data_files(spark, store):
    with pytest.raises(Exception, match="disk full"), store.draft() as draft:
        draft.replace("a", spark.range(2))
        draft.replace(
            "b", spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
        )
    assert store.versions() == []
    assert not list(Path(store.path).rglob("*.parquet"))


def test_orphaned_files_from_killed_writer_are_ignored(spark, store):
    store.draft().replace("a", spark.range(3))
    with store.draft() as draft:
        draft.append("a", spark.range(7, 8))
        draft.commit()
    assert collect_sorted_values(store.release().table("a"), "id") == [7]


def test_commit_fails_after_concurrent_commit(spark, store):
    stale_draft = store.draft()
    concurrent_draft = store.draft()
    stale_draft.replace("a", spark.range(1))
    concurrent_draft.replace("a", spark.range(5, 6))
    concurrent_draft.commit()
    with pytest.raises(FileExistsError):
        stale_draft.commit()
    assert collect_sorted_values(store.release().table("a"), "id") == [5]


def test_scratch_path_is_under_shared_root(spark):
    assert scratch_path(spark, "step").startswith(shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/s"}, sparkContext=context
            )
        )
        == "hdfs:/s"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_file_path(df):
        return urlparse(df.inputFiles()[0]).path

    unscoped_path = get_file_path(materialize(spark.range(1)))
    with scratch_scope():
        scoped_paths = [
            get_file_path(df)
            for df in run_concurrently(
                spark, [partial(materialize, spark.range(1))] * 2
            )
        ]
        assert all(map(os.path.exists, scoped_paths))
    assert os.path.exists(unscoped_path) and not any(map(os.path.exists, scoped_paths))
