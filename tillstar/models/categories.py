"""Predict a product's category from its brand and the words in its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import plain_words
from tillstar.operators.joins import Lookup, look_up
from tillstar.scratch import materialize


def _extract_features(products: DataFrame, *columns: str) -> DataFrame:
    brand = F.array_join(plain_words("brand"), " ")
    features = F.array_append(
        F.array_distinct(plain_words("name")),
        F.when(brand != "", F.concat(F.lit("by "), brand)),
    )
    return products.select(*columns, F.explode(features).alias("clue")).dropna(
        subset="clue"
    )


def learn_category_weights(labelled: DataFrame) -> DataFrame:
    """Return the model as a table with a weight (``vote``) per feature (``clue``) and ``category``.

    The weight is the squared fraction of the feature's products in the category. Squaring lets one discriminative
    word outweigh several weak ones, and adding one to the denominator down-weights rare features.
    """
    counts = _extract_features(labelled, "category").groupBy("clue", "category").count()
    totals = counts.groupBy("clue").agg(F.sum("count").alias("total"))
    # Decimal weights keep the score deterministic regardless of summation order.
    weight = F.pow(F.col("count") / (F.col("total") + 1), 2).cast("decimal(8,7)")
    return materialize(
        counts.join(totals, "clue").select("clue", "category", weight.alias("vote"))
    )


def predict_categories(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to products; one without a known clue gets the commonest category."""

    def top_category(score_column: str):
        return F.min_by("category", F.struct(-F.col(score_column), "category"))

    weights = look_up(
        _extract_features(unlabelled, "product_id"),
        Lookup(learn_category_weights(labelled), ["clue"]),
        spread_by="product_id",
    )
    scores = weights.groupBy("product_id", "category").agg(F.sum("vote").alias("score"))
    predictions = scores.groupBy("product_id").agg(
        top_category("score").alias("predicted_category")
    )
    default_category = (
        labelled.groupBy("category").count().agg(top_category("count")).scalar()
    )
    with_predictions = unlabelled.join(predictions, "product_id", "left")
    return with_predictions.withColumn(
        "predicted_category", F.coalesce("predicted_category", default_category)
    )
