"""Prefilter the large side of a join with a Bloom filter before it is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.codes import hash_of

# Maximum number of rows to broadcast, each holding an index and a 64-bit word.
_BLOOM_FILTER_WORDS = 1 << 20


def filter_possible_matches(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``probe_df`` with a null-safe key match in ``build_df``, plus some false positives.

    The keys must have the same types on both sides. The Bloom filter built from ``build_df`` has a bounded size,
    so its false positive rate grows beyond about ten million keys. The subsequent exact join removes those rows.
    """
    key_hash = hash_of(keys)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
