"""Select the top rows of each group. Each task prunes its rows map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.schema import ARRIVAL_ORDER


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the latest row per key according to ``order``, with any additional aggregates of the group."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order)).alias("_winner"), *aggregates
    )
    return latest.select(
        *("_winner.*" if name == "_winner" else name for name in latest.columns)
    )


def max_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Return the rows with the highest ``measure`` in each group, including ties."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(measure)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def most_frequent(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return the mode of ``value_col`` per key as ``top_value``, and its count as ``top_rows``.

    Ties go to the lowest value. Additional aggregates run over one row per value, with its count in ``rows``.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    top_value = F.min_by(value_col, F.struct(-F.col("rows"), value_col))
    return counts.groupBy(*keys).agg(
        *aggregates, top_value.alias("top_value"), F.max("rows").alias("top_rows")
    )
