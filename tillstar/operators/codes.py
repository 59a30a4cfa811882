"""Compact hash keys that replace multiple string fields during shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_HASH_SEEDS = 16


def hash_of(fields: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the fields that, unlike Spark's built-in hash, is sensitive to the position of nulls."""
    return F.xxhash64(F.lit(seed), *fields, *map(F.isnull, fields))


def collision_free_hash(distinct_df: DataFrame, fields: Sequence[str]) -> Column:
    """Return a hash of ``fields`` verified to have no collisions in ``distinct_df``, which must be unique on them.

    For rows whose field values appear in ``distinct_df``, comparing hashes is equivalent to comparing the fields.
    """
    for seed in range(_MAX_HASH_SEEDS):
        hash_key = hash_of(fields, seed)
        if distinct_df.groupBy(hash_key).count().filter("count > 1").isEmpty():
            return hash_key
    raise ValueError(f"some members are equal in {', '.join(fields)}")
