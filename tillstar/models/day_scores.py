"""Compute daily anomaly scores for one outlet or category against a baseline of its own and market-wide sales."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pseudo-count of sales that shrinks each series towards the market's seasonal pattern.
PRIOR_SALES = 10
# Sales arrive in baskets, so two or three in one day are not anomalous even at the lowest-volume outlet.
MIN_EXPECTED_SALES = 0.1
# A change of a few percent is not anomalous even if the average ticket is otherwise constant.
MIN_TICKET_DISPERSION = 0.05


def market_calendar(observed: pd.Series) -> pd.DataFrame:
    """Return each observed ``day`` with its ``week``, ``weekday``, ``year`` and market baseline (``pattern``)."""
    days = observed.index.to_numpy()
    dates = days.astype("datetime64[D]")
    years = dates.astype("datetime64[Y]")
    months = dates.astype("datetime64[M]").astype(int) % 12
    weekdays = days % 7
    # Add-one smoothing flattens the baseline when the market is too sparse to show seasonality.
    baseline = observed.groupby([months, weekdays]).transform("median").to_numpy() + 1.0
    periods = {
        "week": (dates - years).astype(int) // 7,
        "weekday": weekdays,
        "year": pd.factorize(years.astype(int))[0],
    }
    return pd.DataFrame({"day": days, "pattern": baseline, **periods})


def score_days(
    calendar: pd.DataFrame, daily_sales: pd.DataFrame, threshold: float
) -> pd.DataFrame:
    """Return the days and gaps with an absolute score of at least ``threshold``, given one row per day with sales."""
    day_indices = np.searchsorted(calendar["day"], daily_sales["day"])
    span = {
        name: column.to_numpy()[day_indices.min() : day_indices.max() + 1]
        for name, column in calendar.items()
    }
    counts, revenue = (
        np.bincount(day_indices - day_indices.min(), daily_sales[name])
        for name in ("sale_count", "total_sales")
    )
    sale_days = np.flatnonzero(counts)
    gap_days = np.diff(span["day"][sale_days]) - 1

    # Anomalous gaps would bias the baseline downwards, so refit it without those found in the first pass.
    is_reporting = np.ones(len(counts), bool)
    for _ in range(2):
        expected = _expected_counts(span, counts, is_reporting)
        residuals = _deviance_residuals(
            counts, np.maximum(expected, MIN_EXPECTED_SALES)
        )
        # The median absolute residual times 1.4826 estimates overdispersion and is robust to outliers.
        dispersion = max(1.0, 1.4826 * np.median(np.abs(residuals[is_reporting])))
        expected_in_gaps = np.add.reduceat(expected * (counts == 0), sale_days)[:-1]
        expected_in_gaps += (gap_days + 1 - np.diff(sale_days)) * expected.mean()
        gap_scores = (
            _deviance_residuals(np.zeros(len(expected_in_gaps)), expected_in_gaps)
            / dispersion
        )
        is_anomalous_gap = (gap_days > 1) & (gap_scores <= -threshold)
        is_reporting = (counts > 0) | ~np.append(
            np.repeat(is_anomalous_gap, np.diff(sale_days)), False
        )

    avg_tickets = revenue[sale_days] / counts[sale_days]
    count_scores = residuals / dispersion
    ticket_scores = np.zeros(len(counts))
    ticket_scores[sale_days] = _ticket_z_scores(avg_tickets, counts[sale_days])
    use_ticket_score = np.abs(ticket_scores) > np.abs(count_scores)
    scores = np.where(use_ticket_score, ticket_scores, count_scores)
    is_anomalous_day = is_reporting & (np.abs(scores) >= threshold)
    measures = np.where(
        use_ticket_score[is_anomalous_day], "ticket", "sale_count"
    ).tolist()
    expected_counts = np.append(
        expected[is_anomalous_day], expected_in_gaps[is_anomalous_gap]
    )
    return pd.DataFrame(
        {
            "day": np.append(
                span["day"][is_anomalous_day],
                span["day"][sale_days[:-1][is_anomalous_gap]] + 1,
            ),
            "days": np.append(
                np.ones(is_anomalous_day.sum(), int), gap_days[is_anomalous_gap]
            ),
            "sale_count": np.pad(
                counts[is_anomalous_day], (0, is_anomalous_gap.sum())
            ).astype(np.int64),
            "expected_count": expected_counts,
            "total_sales": np.pad(
                revenue[is_anomalous_day], (0, is_anomalous_gap.sum())
            ),
            "expected_sales": expected_counts * np.median(avg_tickets),
            "measure": pd.array(
                [*measures, *["silence"] * is_anomalous_gap.sum()], "string[python]"
            ),
            "score": np.append(scores[is_anomalous_day], gap_scores[is_anomalous_gap]),
        }
    )


def _expected_counts(
    span: dict[str, np.ndarray], counts: np.ndarray, is_reporting: np.ndarray
) -> np.ndarray:
    """Scale the market baseline to the series, then adjust for the series' weekday, seasonal and yearly effects.

    Adjustments are leave-one-out so that an anomaly cannot mask itself.
    """
    expected = span["pattern"] * counts.sum() / span["pattern"][is_reporting].sum()
    for periods in (span["weekday"], span["week"], span["year"]):
        actual, predicted = (
            np.bincount(periods, values)[periods] - values + PRIOR_SALES
            for values in (counts, expected * is_reporting)
        )
        expected = expected * actual / predicted
    return expected


def _deviance_residuals(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return Poisson deviance residuals, which are approximately normal even for small counts."""
    deviance = 2 * (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
        - counts
        + expected
    )
    return np.sign(counts - expected) * np.sqrt(np.maximum(deviance, 0))


def _ticket_z_scores(avg_tickets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return robust z-scores on an arcsinh scale, which is logarithmic for large tickets but allows zero and refunds."""
    transformed = np.arcsinh(10 * avg_tickets / (np.median(np.abs(avg_tickets)) or 1.0))
    p05, median, p95 = np.quantile(transformed, [0.05, 0.5, 0.95])
    # Averages over fewer sales have higher variance. The 5th and 95th percentiles are 3.29 standard deviations apart.
    small_sample_factor = np.sqrt(np.maximum(counts.mean() / counts, 1))
    return (transformed - median) / (
        small_sample_factor * max((p95 - p05) / 3.29, MIN_TICKET_DISPERSION)
    )
