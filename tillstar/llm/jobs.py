"""Built-in corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``) and
``embeddings`` (``vec_id``, ``embedding``). Jobs that write data use a new shared scratch directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import doc_id
from tillstar.llm.exact_duplicates import DigestIndex
from tillstar.llm.language import fit_language_model, detect_language
from tillstar.llm.mixing import assign_round_robin_weights, plan_mix
from tillstar.llm.near_duplicates import cluster_near_duplicates
from tillstar.llm.neighbours import build_index
from tillstar.llm.packing import pack_documents
from tillstar.llm.privacy import replace_personal_data
from tillstar.llm.quality import compute_document_statistics, fit_quality_model
from tillstar.llm.repeats import remove_repeats
from tillstar.llm.token_files import read_token_files, write_token_files
from tillstar.scratch import scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
SECRET_CONF_KEY = "spark.tillstar.surrogates.secret"
# Surrogates generated with this public key are open to dictionary attacks. Set a private key for any released corpus.
_PUBLIC_DEFAULT_SECRET = "tillstar"

# Reference implementation of exact_duplicates in DuckDB SQL, used to check it in tests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index, keeping the largest ``doc_id`` for each distinct text."""
    return DigestIndex(spark, scratch_path(spark, "digests")).add(
        read_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents. One third are ``held_out``: their labels are excluded from training."""
    held_out = _in_fold(1, 3)
    doc_stats = compute_document_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(
        doc_stats, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = doc_stats.select(
        "doc_id", held_out.alias("held_out"), model.score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), 20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a minimum similarity of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-document sampling for a corpus-sized mix, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).drop(
        "digest", "pieces"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's dominant language. One quarter of the documents are ``held_out`` from training."""
    held_out = _in_fold(2, 4)
    docs = read_table(spark, data_dir, "documents")
    prediction = detect_language(fit_language_model(docs.filter(~held_out)))
    return docs.select(
        doc_id(), held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) AS n_spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarise the result for each document."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to positions in 2,048-word sequences, each with no duplicates and at most four sources."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, each terminated by id 1, then read the files back and checksum the ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    path = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=1
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in each text with surrogates, keyed by the session's ``SECRET_CONF_KEY`` value."""
    secret = spark.conf.get(SECRET_CONF_KEY, _PUBLIC_DEFAULT_SECRET).encode()
    pseudonymised = replace_personal_data(
        read_table(spark, data_dir, "documents"), secret
    )
    return pseudonymised.selectExpr(
        "doc_id",
        "text",
        "size(entities) AS n_entities",
        "to_json(entities) AS entities",
    )


JOBS = {
    job.__name__: job
    for job in (
        exact_duplicates,
        quality_scores,
        nearest_neighbours,
        near_duplicates,
        source_mix,
        document_languages,
        repeated_passages,
        packed_sequences,
        token_files,
        surrogate_texts,
    )
}
