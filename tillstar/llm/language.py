"""Word-level language identification, so code-switched text is split into spans instead of being misclassified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.documents import valid_utf8_text
from tillstar.llm.language_model import LABEL_TYPE, LanguageModel, train
from tillstar.llm.steps import map_texts

# Bounds the size of the training sample and of the model sent to every task (1 MB per language).
MAX_LANGUAGES = 256
_PASSAGE_CHARACTERS = 400
# Budget for slice bytes times number of languages. Working memory is proportional to this product.
_CELLS_PER_SLICE = 16 << 20


def fit_language_model(
    docs: DataFrame, passages_per_language: int = 1000, steps: int = 200, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``passages_per_language`` 400-character passages per language.

    Passages are sampled uniformly from all parts of all texts, based only on content hashes, and deduplicated.
    Rows with a null ``lang`` or with no letters in their text are ignored.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).filter("lang IS NOT NULL")
    labelled = labelled.withColumn(
        "passages", F.ceil(F.length("text") / _PASSAGE_CHARACTERS)
    ).filter("text != ''")
    passage_counts = labelled.groupBy("lang", F.xxhash64("text")).agg(
        F.max("passages").alias("passages")
    )
    language_totals = (
        passage_counts.groupBy("lang")
        .agg(F.sum("passages"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    sampled_passages = (
        labelled.join(
            F.broadcast(
                docs.sparkSession.createDataFrame(
                    language_totals, "lang string, total bigint"
                )
            ),
            "lang",
        )
        .withColumn("fingerprint", F.xxhash64(F.lit(seed), "text"))
        .withColumn("number", F.explode(F.expr("sequence(0, passages - 1)")))
        .filter(
            F.pmod(F.xxhash64("fingerprint", "number"), F.col("total"))
            < passages_per_language
        )
        .selectExpr(
            "lang",
            f"substring(text, number * {_PASSAGE_CHARACTERS} + 1, {_PASSAGE_CHARACTERS}) AS passage",
        )
        .distinct()
    )
    passage_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"))
    )
    sample = (
        sampled_passages.withColumn("place", passage_rank)
        .filter(F.col("place") <= passages_per_language)
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    return train(
        sample["passage"].combine_chunks(), sample["lang"].to_pylist(), steps, seed
    )


def detect_language(model: LanguageModel, text_col: Column | str = "text") -> Column:
    """Return a struct of the full text's dominant ``lang``, its expected share of letters as ``score``, and ``spans``.

    A span is a run of words in one language: ``first_word`` (zero-based), ``words`` and ``lang``. Words without
    letters get no label of their own. Null texts and texts without letters return ``und`` with a score of 0 and
    no spans, as does every text if the model has no languages. Ties go to the language that sorts first.
    """
    return map_texts(
        valid_utf8_text(text_col),
        model.label,
        LABEL_TYPE,
        _CELLS_PER_SLICE // max(len(model.languages), 4),
    )
