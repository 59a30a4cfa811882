"""Pseudonymise personal data (PII) with keyed surrogates, preserving readability and referential integrity.

Each entity maps to one surrogate across the corpus, regardless of formatting, and no surrogate collides with
another surrogate or a real entity. Candidates come from a keyed hash (:mod:`tillstar.llm.surrogates`). Collisions
are detected by grouping all candidates with all real values, and unassigned entities retry with new candidates.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import doc_id, valid_utf8_text, text_digest
from tillstar.llm.entities import find_mentions, replace_spans
from tillstar.llm.steps import map_texts, store
from tillstar.llm.surrogates import format_surrogate, generate_surrogate
from tillstar.llm.texts import text_slices
from tillstar.operators.joins import Lookup, look_up, repartition_for_fanout

_ATTEMPTS_PER_PASS = 6
_MAX_PASSES = 20
_MENTION_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "value": pa.string()}
)
_MENTIONS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, value: string>>"
)
_REWRITTEN_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "entities": pa.list_(pa.struct(_MENTION_ARROW_TYPE.fields[:3])),
    }
)
_REWRITTEN_TYPE = "struct<text: string, entities: array<struct<start: bigint, end: bigint, kind: string>>>"


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text`` and its ``entities`` for every input row.

    Each entity has a ``kind``, and ``start`` and ``end`` offsets into the new text. Replaces personal names, email
    and IP addresses, phone, card, bank account and social security numbers, and credentials. The result contains
    none of the original values. Texts are scanned in full; those without entities, including null and empty texts,
    are returned unchanged. Identical texts produce identical output regardless of their ids.
    """
    join_key = F.struct(doc_id(), text_digest().alias("digest")).alias("key")
    detected = map_texts(
        valid_utf8_text(),
        lambda texts: pa.array(find_mentions(texts), pa.list_(_MENTION_ARROW_TYPE)),
        _MENTIONS_TYPE,
    )
    mentions = store(docs.select(join_key, F.inline(detected)))
    surrogates = assign_surrogates(mentions.select("kind", "value"), secret)
    edits = store(
        look_up(mentions, Lookup(surrogates, ["kind", "value"]), spread_by="key")
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "kind", "stand_in"))
            ).alias("edits")
        )
    )
    # Send only the texts that have edits to the Python UDF.
    rewritten = F.arrow_udf(_rewrite_texts, _REWRITTEN_TYPE)(
        valid_utf8_text(F.expr("nvl2(edits, text, '')")), "edits"
    )
    return (
        docs.select(join_key, F.col("text").cast("string"))
        .join(edits, "key", "left")
        .withColumn("new", rewritten)
        .selectExpr("key.doc_id", "nvl2(edits, new.text, text) AS text", "new.entities")
    )


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique surrogate (``stand_in``) that matches no real value.

    On a collision, the candidate goes to the entity with the lowest attempt number, then to the one that sorts first.
    """

    def generate_batch(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(secret, *row) for row in rows], pa.string())

    originals = pending = store(entities.distinct())
    assigned = originals.limit(0).withColumn("stand_in", F.col("value"))
    for first_attempt in range(0, _MAX_PASSES * _ATTEMPTS_PER_PASS, _ATTEMPTS_PER_PASS):
        attempt_numbers = F.lit(
            list(range(first_attempt, first_attempt + _ATTEMPTS_PER_PASS))
        )
        attempts = repartition_for_fanout(pending, "value").withColumn(
            "attempt", F.explode(attempt_numbers)
        )
        candidates = attempts.withColumn(
            "stand_in",
            F.arrow_udf(generate_batch, "string")("kind", "value", "attempt"),
        )
        # Reserve real values and assigned surrogates with attempt -1, so they take priority over every candidate.
        reserved = (
            assigned.select("stand_in")
            .union(originals.select("value"))
            .withColumn("attempt", F.lit(-1))
        )
        newly_assigned = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("stand_in")
            .agg(F.min(F.struct("attempt", "kind", "value")).alias("winner"))
            .filter("winner.attempt >= 0")
            .groupBy("winner.kind", "winner.value")
            .agg(F.min_by("stand_in", "winner.attempt").alias("stand_in"))
        )
        assigned = store(assigned.unionByName(newly_assigned))
        if assigned.count() == originals.count():
            return assigned
        pending = originals.join(assigned, ["kind", "value"], "left_anti")
    raise RuntimeError(
        "the corpus holds so many entities of one format that no distinct stand-ins are left"
    )


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def apply_edits(
        text: str, text_edits: list[dict] | None
    ) -> tuple[str, list[tuple[int, int, str]]]:
        replacements, entities, shift = [], [], 0
        for start, end, kind, surrogate in (edit.values() for edit in text_edits or ()):
            formatted = format_surrogate(kind, surrogate, text[start:end])
            replacements.append((start, end, formatted))
            entities.append((start + shift, start + shift + len(formatted), kind))
            shift += len(formatted) - (end - start)
        return replace_spans(text, replacements), entities

    chunks = (
        map(apply_edits, texts[chunk].to_pylist(), edits[chunk].to_pylist())
        for chunk in text_slices(texts)
    )
    return pa.concat_arrays(
        [pa.array(list(chunk), _REWRITTEN_ARROW_TYPE) for chunk in chunks]
    )
