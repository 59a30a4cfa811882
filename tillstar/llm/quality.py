"""A quality classifier: kernel ridge regression on text statistics, calibrated into a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is linear in a
fixed number of features. Each partition computes partial sums of the normal equations, and only the aggregated
system is solved on the driver. Isotonic regression then maps leave-one-out scores to probabilities. Both steps
use every labelled row.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import make_list_array
from tillstar.llm.documents import doc_id
from tillstar.llm.statistics import STATISTICS, text_statistics
from tillstar.llm.steps import store
from tillstar.operators.joins import Lookup, look_up

# Prevents a statistic with near-zero variance in the training set from dominating the distances of unseen texts.
_MIN_STDDEV = 0.02
_MAX_Z_SCORE = 5.0
_SCORE_LEVELS = 1000


@dataclasses.dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel on standardised values."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        size: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        frequencies = np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (len(mean), size // 2)
        )
        return cls(mean, np.maximum(stddev, _MIN_STDDEV), frequencies)

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        z_scores = np.clip(
            (values - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Ridge weights that predict a text's mean-centred label, and the isotonic curve that calibrates the result."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 for a column of :func:`text_statistics`."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            scores = np.interp(
                self.features(batch) @ self.weights, self.knots, self.probabilities
            )
            # Round because floating-point sums over partitions differ in their last digits between runs.
            return pa.array(scores.round(6))

        return F.arrow_udf(predict_proba, "double")(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``statistics`` and a ``row`` id, so that fitting and scoring read the texts only once."""
    doc_stats = docs.select(doc_id(), text_statistics().alias("statistics"))
    return store(doc_stats.withColumn("row", F.monotonically_increasing_id()))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    size: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with ``size`` features on the ``doc_stats`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    Null labels and null ids are ignored, and multiple labels for one id are averaged. Duplicate documents count
    once per occurrence. If all labels are equal, the model always predicts that label; with no labels, it predicts 0.5.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    joined = look_up(doc_stats, Lookup(doc_labels, ["doc_id"]), spread_by="row")
    examples = store(joined.select("statistics", "label"))
    if examples.isEmpty():
        feature_map = FourierFeatures.draw(
            np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), 2, bandwidth, seed
        )
        return QualityModel(feature_map, np.zeros(2), np.zeros(1), np.full(1, 0.5))

    vector = array_to_vector("statistics")
    mean, stddev, mean_label = examples.agg(
        Summarizer.mean(vector), Summarizer.std(vector), F.avg("label")
    ).first()
    feature_map = FourierFeatures.draw(
        mean.toArray(), stddev.toArray(), size, bandwidth, seed
    )
    examples = examples.withColumn("departure", F.col("label") - mean_label)
    gram, moments = _compute_normal_equations(examples, feature_map)
    # Invert by eigendecomposition: some OpenBLAS builds hang in threaded LU after a fork, and launching the JVM forks.
    gram_inverse = np.linalg.pinv(gram + penalty * np.eye(len(gram)), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        feature_map,
        weights,
        *_fit_calibration(examples, feature_map, weights, gram_inverse),
    )


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y``, aggregating by equation so that no task receives all partitions' full matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 * feature_map.frequencies.shape[1]
        total = np.zeros((size, size + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            total += features.T @ np.column_stack(
                [features, batch["departure"].to_numpy()]
            )
        yield pa.record_batch(
            {
                "equation": np.arange(size),
                "terms": make_list_array(np.full(size, size + 1), total.ravel()),
            }
        )

    equations = (
        examples.mapInArrow(sum_partition, "equation bigint, terms array<double>")
        .groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("terms")))
    )
    system = np.array([terms.toArray() for _, terms in sorted(equations.collect())])
    return system[:, :-1], system[:, -1]


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the leave-one-out scores, returning its knots and probabilities."""

    def quantise_loo_scores(statistics: pa.Array, centred_labels: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        scores = (features @ weights - leverage * centred_labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.rint(np.clip(scores, -2, 2) * _SCORE_LEVELS).astype(np.int64)
        )

    level = F.arrow_udf(quantise_loo_scores, "bigint")("statistics", "departure")
    level_stats = (
        examples.withColumn("level", level)
        .groupBy("level")
        .agg(F.avg("label"), F.count("*"))
        .collect()
    )
    levels, means, counts = np.array(sorted(level_stats)).T
    return levels / _SCORE_LEVELS, isotonic_fit(means, counts)


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``values`` by weighted least squares, using pool adjacent violators (PAVA)."""
    blocks: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        length = 1
        while blocks and blocks[-1][0] > mean:
            last_mean, last_weight, last_length = blocks.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight = weight + last_weight
            length = length + last_length
        blocks.append((mean, weight, length))
    means, _, lengths = zip(*blocks)
    return np.repeat(means, lengths)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, without a shuffle. Null text is scored as empty."""
    return docs.filter(model.score(text_statistics()) >= min_score)
