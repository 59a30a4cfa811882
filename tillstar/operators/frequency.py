"""Find the most frequent column values (heavy hitters) in a single pass with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every input task yields a sketch. Merging them all in one task would be slow for a large table.
MERGE_TASKS = 64


def frequent_values(
    df: DataFrame, columns: Mapping[str, Column], error: float
) -> DataFrame:
    """Return ``column_name``, ``key_value`` and ``row_estimate`` for the most frequent values of same-typed columns.

    Each estimate is accurate to within ``error`` times the row count, treating omitted values as 0.
    The result has at most ``2 * MERGE_TASKS / error`` rows per column.
    """
    top_k = math.ceil(2 / error)
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", value, F.lit(top_k), F.lit(3 * top_k)
            ).alias("top"),
        )
        for name, value in columns.items()
    )
    return (
        df.groupBy(F.spark_partition_id() % MERGE_TASKS)
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("column_name", F.inline("top").alias("key_value", "rows"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("row_estimate"))
    )
