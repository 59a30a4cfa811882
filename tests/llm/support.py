"""Helpers for building test documents. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
# Extra columns added to every table to catch name collisions with the columns that the operators create.
CONFLICTING_COLUMN_NAMES = """
    digest row key document place size copies copy kept score node start length count data edits label held_out
    statistics cell passages shard weight a.b
""".split()
SYLLABLES = {
    "en": "th he in er an re on at nd ing ly wh".split(),
    "de": "sch ein ung keit ch ge ver ü ä pf tz lich".split(),
    "es": "ción ado mente ñ ue que os ll rr ja í ez".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate sentences of pseudo-words from syllables typical of the given language."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and long texts, duplicate rows and duplicate IDs."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n", "de", "books"),
        (4, "12 + 34 = 46", "en", "web"),
        *[(5, generate_text("repeated", 80), "en", "web")] * 3,
        (6, generate_text("repeated", 80), "en", "books"),
        (7, generate_text("one", 60, "de"), "de", None),
        (7, generate_text("other", 70, "es"), "es", "Éditions"),
        (None, generate_text("nameless", 50), None, "web"),
        (None, generate_text("nameless too", 50), "en", "web"),
        (None, generate_text("one", 60, "de"), "de", "web"),
        (-(2**63), "é\x00😀 中文 <|endoftext|> é\x1c", "en", ""),
        (2**63 - 1, generate_text("long", 30_000), "en", "books"),
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table and append the conflicting columns. Rows may omit trailing columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return table


def make_docs(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(3)


def write_corpus(corpus_dir: Path, documents=(), labels=(), embeddings=()) -> str:
    """Write the three input tables as Parquet. Omitted tables are written empty."""
    pq.write_table(
        make_arrow_table(documents, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, LABEL_SCHEMA), corpus_dir / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table(embeddings, VECTOR_SCHEMA), corpus_dir / "embeddings.parquet"
    )
    return str(corpus_dir)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
