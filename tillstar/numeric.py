"""NumPy helpers that run inside tasks, on pieces whose size the calling job bounds."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# The helpers travel with the tasks, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEKS_PER_YEAR = 365.25 / 7
SEASON_HARMONICS = 3
HALF_LIFE_YEARS = 3
TREND_YEARS = 8


def label_components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For the nodes ``0..size-1`` and the edges ``left[i]``-``right[i]``: each node's lowest connected node."""
    lowest = np.arange(size)
    while not np.array_equal(lowest[left], lowest[right]):
        ends = lowest[left], lowest[right]
        np.minimum.at(lowest, np.maximum(*ends), np.minimum(*ends))
        while not np.array_equal(lowest, lowest[lowest]):
            lowest = lowest[lowest]
    return lowest


def fit_poisson_regression(
    features: np.ndarray, counts: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Coefficients of a weighted Poisson regression with ridge penalties. The first feature must be the constant 1."""
    coefficients = np.zeros(features.shape[1])
    coefficients[0] = np.log(np.average(counts, weights=weights))
    weighted = features.T * weights
    for _ in range(100):
        expected = np.exp(features @ coefficients)
        curvature = (weighted * expected) @ features + np.diag(penalties)
        step = np.linalg.solve(
            curvature, weighted @ (counts - expected) - penalties * coefficients
        )
        coefficients += step / max(1.0, np.abs(features @ step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def forecast_weekly_series(
    weeks: np.ndarray, units: np.ndarray, coming: np.ndarray
) -> np.ndarray:
    """The counts to expect in the ``coming`` weeks, from their trend and, given a year of them, their season.

    All weeks count, the older ones less. The trend levels off over the years, so no distant week runs away.
    """
    years = (np.append(weeks, coming) - weeks[-1]) / WEEKS_PER_YEAR
    weights = 2 ** (years[: len(weeks)] / HALF_LIFE_YEARS)
    level = np.average(units, weights=weights)
    if level < 1e-12:
        return np.full(len(coming), level)
    harmonics = np.arange(1, SEASON_HARMONICS + 1 if len(units) >= 52 else 1)
    angles = 2 * np.pi * np.outer(years, harmonics)
    trend = TREND_YEARS * np.tanh(years / TREND_YEARS)
    features = np.column_stack(
        [np.ones_like(years), trend, np.sin(angles), np.cos(angles)]
    )
    # Finer wiggles need more evidence, and a trend needs more than a few weeks.
    penalties = np.concatenate([[0.0, 100 + level], np.tile(10.0 * harmonics**3, 2)])
    return np.exp(
        features[len(weeks) :]
        @ fit_poisson_regression(features[: len(weeks)], units, weights, penalties)
    )
