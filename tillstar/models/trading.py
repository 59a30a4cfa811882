"""Trading calendar helpers: the dates covered by the warehouse and the last regular trading day."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAYS_PER_YEAR = 366
# A regular trading week has at least this share of the median weekly sale count, and follows the previous
# week with sales within this multiple of the median interval.
_MIN_REGULAR_SHARE = 0.1
_MAX_REGULAR_INTERVALS = 4


def observed_days(facts_df: DataFrame) -> pd.Series:
    """Count sales per observed day, indexed by days since the Unix epoch. The date range bounds the result size.

    Observed days are days with sales and the zero-filled gaps between them. Market-wide gaps of over a year,
    such as those caused by a misdated sale, are treated as missing data and omitted.
    """
    counts_df = (
        facts_df.dropna(subset="sale_date").groupBy(F.unix_date("sale_date")).count()
    )
    days, counts = np.array(sorted(counts_df.collect()), np.int64).reshape(-1, 2).T
    gaps = np.diff(days, append=days[-1:] + 1)
    spans = [
        range(day, day + (gap if gap <= _DAYS_PER_YEAR else 1))
        for day, gap in zip(days, gaps)
    ]
    return pd.Series(counts, days).reindex(
        np.array([day for span in spans for day in span], np.int64), fill_value=0
    )


def week_numbers(days: np.ndarray) -> np.ndarray:
    """Convert epoch days to Monday-to-Sunday week numbers. Week 0 contains Thursday, 1970-01-01."""
    return (days + 3) // 7


def last_regular_trading_day(daily_counts: pd.Series) -> datetime.date | None:
    """Return the last sale date, ignoring outlier weeks that follow a long gap or have very few sales."""
    nonzero_counts = daily_counts[daily_counts > 0]
    if nonzero_counts.empty:
        return None
    weeks = week_numbers(nonzero_counts.index)
    weekly_counts = nonzero_counts.groupby(weeks).sum()
    intervals = weekly_counts.index.to_series().diff()
    is_outlier = weekly_counts < _MIN_REGULAR_SHARE * weekly_counts.median()
    is_outlier |= intervals > _MAX_REGULAR_INTERVALS * intervals.median()
    last_day = nonzero_counts.index[
        weeks <= max(weekly_counts.index[~is_outlier], default=weeks[-1])
    ][-1]
    return np.datetime64(int(last_day), "D").item()
