"""Document conventions shared by all corpus operators, and helpers to apply their results to full rows.

Ids may be null or duplicated, so a document is identified by its ``doc_id`` together with its text digest.
Operators work on these narrow keys and only join the texts back at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 1024


def text_bytes(text_col: Column | str = "text") -> Column:
    """Return the text's raw UTF-8 bytes, treating null as empty."""
    column = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def valid_utf8_text(text_col: Column | str = "text") -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(text_bytes(text_col).cast("string"))


def text_digest(text_col: Column | str = "text") -> Column:
    """Return the text's 32-byte SHA-256 digest."""
    return F.unhex(F.sha2(text_bytes(text_col), 256))


def word_count(text_col: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(
        text_bytes(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("bigint")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def select_with_identifiers(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``doc_id``, ``digest``, ``columns`` and a ``row`` id that distinguishes duplicates once materialised."""
    projected = docs.select(doc_id(), text_digest().alias("digest"), *columns)
    return projected.withColumn("row", F.monotonically_increasing_id())


def fetch_documents(
    docs: DataFrame, doc_keys: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join ``doc_keys`` to ``docs`` on ``doc_id`` and ``digest``, adding the full row as a ``document`` struct.

    ``extra_join_keys`` names string columns that must also match. Rows of ``docs`` are deduplicated by join key,
    keeping the one whose other columns sort first. Duplicates are dropped before the shuffle to avoid hot keys.
    """
    extra_key_cols = [
        F.col(name).cast("string").alias(name) for name in extra_join_keys
    ]
    keyed_docs = docs.select(
        F.struct(doc_id(), text_digest().alias("digest"), *extra_key_cols).alias("key"),
        F.struct("*").alias("document"),
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("document").dropFields("text"))
    )
    deduplicated = (
        keyed_docs.withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .drop("place")
    )
    return deduplicated.join(
        doc_keys.withColumn("key", F.struct("doc_id", "digest", *extra_key_cols)), "key"
    ).drop("key")


def chunk_copies(df: DataFrame) -> DataFrame:
    """Explode each row into one row per bounded chunk of its ``copies``. Follow with :func:`expand_copies`."""
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK))
    return df.filter("copies > 0").withColumn("first_copy", F.explode(chunk_starts))


def expand_copies(chunks: DataFrame) -> DataFrame:
    """Explode :func:`chunk_copies` output into one row per zero-based ``copy``. It may be repartitioned first."""
    last_copy = F.least(F.col("first_copy") + _COPIES_PER_CHUNK, "copies") - 1
    return chunks.withColumn(
        "copy", F.explode(F.sequence("first_copy", last_copy))
    ).drop("first_copy", "copies")
