"""Null-safe joins, and lookup joins that tolerate heavy skew, such as one key holding a third of the rows."""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frequency import frequent_values

# Keys with a smaller share of the rows are left to Spark's adaptive skew handling.
MIN_SALTED_SHARE = 0.01
# A coalesced task reads at most roughly this many shuffle partitions' worth of rows.
PARTITIONS_PER_COALESCED_TASK = 16


class Lookup(NamedTuple):
    """A lookup table with one or a few rows per join key, and its join type (``inner`` or ``left``)."""

    table: DataFrame
    keys: Sequence[str]
    how: str = "inner"
    nulls_match: bool = False


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Use all shuffle partitions before a fan-out, since Spark would otherwise size them by the input bytes."""
    return rows.repartition(_shuffle_partitions(rows), *keys)


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition per core before an aggregation whose groups recur throughout the input.

    Each task shuffles a partial aggregate per group, so with one task per file the shuffle grows as files times groups.
    The shuffle partition count sets a lower bound, in case the cluster's executors have not been allocated yet.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        max(num_cores, _shuffle_partitions(rows) // PARTITIONS_PER_COALESCED_TASK)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def look_up(rows: DataFrame, *lookups: Lookup, spread_by: Column | str) -> DataFrame:
    """Join each lookup table to ``rows``, salting hot keys.

    A table within ``spark.sql.autoBroadcastJoinThreshold`` is left for Spark to broadcast. For larger
    ones, a single pass over the key columns detects the keys that would overload a task. Their rows are
    salted with the hash of ``spread_by``, ideally a row id, and only the lookup rows for those keys are
    replicated.
    """
    key_hashes = _non_broadcast_key_hashes(lookups)
    return _join_all(
        rows,
        lookups,
        _hot_key_task_counts(rows, key_hashes) if key_hashes else {},
        spread_by,
    )


def group_and_look_up(
    rows: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    first: Lookup,
    *others: Lookup,
) -> DataFrame:
    """Aggregate ``rows`` by ``group_cols``, which must include all lookup keys, and join each lookup table.

    The rows are partitioned by the ``first`` lookup's join keys, so the aggregation and that join share one shuffle.
    Hot keys are salted as in :func:`look_up`. If a single group would overload a task, the aggregation falls back
    to a separate shuffle with map-side partial aggregation.
    """
    key_hashes = _non_broadcast_key_hashes([first, *others])
    group_hash = F.xxhash64(*group_cols)
    hot_keys = (
        _hot_key_task_counts(rows, {**key_hashes, "*": group_hash})
        if key_hashes
        else {}
    )
    key_name = ",".join(first.keys)
    if key_name not in key_hashes or hot_keys.get("*"):
        return _join_all(
            rows.groupBy(*group_cols).agg(*aggregates),
            [first, *others],
            hot_keys,
            group_hash,
        )
    if task_counts := hot_keys.get(key_name):
        rows, first = _salt_hot_keys(rows, first, task_counts, group_hash)
        group_cols = [*group_cols, "_salt"]
    grouped = rows.repartition(*first.keys).groupBy(*group_cols).agg(*aggregates)
    return _join_all(_join(grouped, first).drop("_salt"), others, hot_keys, group_hash)


def _non_broadcast_key_hashes(lookups: Sequence[Lookup]) -> dict[str, Column]:
    return {
        ",".join(lookup.keys): F.xxhash64(*lookup.keys)
        for lookup in lookups
        if not fits_broadcast(lookup.table)
    }


def _join_all(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    hot_keys: Mapping[str, dict[int, int]],
    spread_by: Column | str,
) -> DataFrame:
    for lookup in lookups:
        task_counts = hot_keys.get(",".join(lookup.keys))
        rows = (
            _join(*_salt_hot_keys(rows, lookup, task_counts, spread_by)).drop("_salt")
            if task_counts
            else _join(rows, lookup)
        )
    return rows


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the session's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    if lookup.nulls_match:
        return join_null_safe(rows, lookup.table, lookup.keys, lookup.how)
    return rows.join(lookup.table, list(lookup.keys), lookup.how)


def _hot_key_task_counts(
    rows: DataFrame, key_hashes: Mapping[str, Column]
) -> dict[str, dict[int, int]]:
    """For each named key, map the hashes of its hot values to the number of tasks each needs."""
    # Counting a constant gives the total row count in the same pass.
    cols_to_count = {**key_hashes, "": F.lit(0).cast("bigint")}
    counts = frequent_values(rows, cols_to_count, error=MIN_SALTED_SHARE / 2).collect()
    total_rows = sum(count for key_name, _, count in counts if not key_name)
    num_partitions = _shuffle_partitions(rows)
    task_counts = defaultdict(dict)
    for key_name, key_hash, count in counts:
        if count / total_rows > max(MIN_SALTED_SHARE, 1 / num_partitions):
            task_counts[key_name][key_hash] = math.ceil(
                num_partitions * count / total_rows
            )
    return task_counts


def _salt_hot_keys(
    rows: DataFrame,
    lookup: Lookup,
    task_counts: dict[int, int],
    spread_by: Column | str,
) -> tuple[DataFrame, Lookup]:
    tasks_by_hash = F.create_map(
        *(
            F.lit(number).cast("bigint")
            for pair in task_counts.items()
            for number in pair
        )
    )
    # Equal numbers have the same hash only if they have the same type.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in lookup.keys)
    )
    num_salts = F.coalesce(F.try_element_at(tasks_by_hash, key_hash), F.lit(1))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated = lookup.table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted, lookup._replace(table=replicated, keys=[*lookup.keys, "_salt"])
