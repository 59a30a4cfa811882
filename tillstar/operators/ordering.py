"""Row numbers, running totals and ranks that avoid moving a whole table or a large group into one partition.

Rows are range-partitioned into balanced, ordered partitions (``_slice``). Each is processed independently
and then offset by the total of the preceding partitions. Spark resamples the range boundaries on every
run, so the partitioned rows are materialized before they are read twice.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import join_null_safe
from tillstar.scratch import materialize


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())


def number_rows(
    df: DataFrame, output_col: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1``. ``order`` must have no ties."""
    sorted_df = _range_partition(df, order).sortWithinPartitions(*order)
    partitioned = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )

    # Collects one row per range partition, so at most one per shuffle partition.
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets: list[int] = []
    last_row_number = after
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets += [last_row_number + 1 - min_id] * (partition_id + 1 - len(offsets))
        last_row_number += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    return partitioned.withColumn(output_col, F.col("_place") + offset).drop(
        "_slice", "_place"
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a cumulative sum within each group for each named value. ``order`` must have no ties."""
    partitioned = materialize(_range_partition(df, [*group_cols, *order]))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns({name: F.sum(name).over(preceding_window) for name in values})
        .dropna(how="all", subset=list(values))
    )
    local_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(value).over(local_window)
        for name, value in values.items()
    }
    # Only a partition's first group can span earlier partitions, so this broadcasts at most one row per partition.
    return (
        join_null_safe(
            partitioned, F.broadcast(offsets), [*group_cols, "_slice"], "left"
        )
        .withColumns(totals)
        .drop("_slice")
    )


def rank_within(
    df: DataFrame, output_col: str, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Rank rows within each group by descending ``measure``. Tied rows share a rank and leave a gap: 1, 1, 3.

    Ties can span partitions. Each partition therefore needs both the preceding row count of its first group
    and that group's last preceding measure value, along with the rank of that value.
    """
    partitioned = materialize(
        _range_partition(df, [*group_cols, F.desc(measure), F.xxhash64(*df.columns)])
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    tie_window = Window.partitionBy(*group_cols, "_last.value").orderBy("_slice")
    cum_rows = F.sum("_rows").over(group_window)
    boundary = F.struct(
        cum_rows.alias("rows"),
        "_last.value",
        (cum_rows - F.sum("_last.ties").over(tie_window)).alias("ahead"),
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice", measure)
        .agg(
            F.struct(F.col(measure).alias("value"), F.count("*").alias("ties")).alias(
                "_tie"
            )
        )
        .groupBy(*group_cols, "_slice")
        .agg(F.sum("_tie.ties").alias("_rows"), F.min("_tie").alias("_last"))
        .withColumn("_ending", boundary)
        .select(
            *group_cols, "_slice", F.lag("_ending").over(group_window).alias("_before")
        )
        .filter("_before IS NOT NULL")
    )
    local_rank = F.rank().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(F.desc(measure))
    )
    continues_tie = F.col(measure).eqNullSafe(F.col("_before.value"))
    offset = F.coalesce(
        F.when(continues_tie, F.col("_before.ahead")), "_before.rows", F.lit(0)
    )
    joined = join_null_safe(
        partitioned, F.broadcast(offsets), [*group_cols, "_slice"], "left"
    )
    return joined.withColumn(output_col, (offset + local_rank).cast("int")).drop(
        "_slice", "_before"
    )
