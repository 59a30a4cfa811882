"""Turn raw documents into packed training sequences: quality filtering, exact and near deduplication, mixing, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
return complete rows of ``docs``. See each operator for how it handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from tillstar.llm.jobs import SOURCE_WEIGHTS, read_table
from tillstar.llm.mixing import assign_round_robin_weights, apply_mix_plan, plan_mix
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    filter_by_quality_score,
)
from tillstar.llm.steps import materialise_step
from tillstar.scratch import scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table. Keep all if there are no labels."""
    model = fit_quality_model(
        compute_document_statistics(docs), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, scratch_path(spark, "digests"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match round-robin source weights of 1, 2 and 3. Drop texts with no words."""
    return apply_mix_plan(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences, placing duplicates created by mixing in separate sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
