"""Forecast weekly unit sales per category from trend and seasonality."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_columns
from tillstar.models.trading import (
    last_regular_trading_day,
    observed_days,
    week_numbers,
)
from tillstar.numeric import forecast_weekly_series
from tillstar.schema import Star
from tillstar.scratch import materialize

_WEEK_START = "date_from_unix_date(week * 7 - 3) AS week_start"


def weekly_units(star: Star) -> DataFrame:
    """Aggregate units sold and the ``last_sale`` date by category and ``week`` number."""
    return (
        star.facts.where("sale_date IS NOT NULL AND quantity > 0")
        .groupBy(
            "product_id", F.expr("int(floor((unix_date(sale_date) + 3) / 7)) AS week")
        )
        .agg(F.sum("quantity").alias("units"), F.max("sale_date").alias("last_sale"))
        .join(star.products.dropna(subset="category"), "product_id")
        .groupBy("category", "week")
        .agg(*sum_columns("units"), F.max("last_sale").alias("last_sale"))
    )


def forecast(
    weekly_df: DataFrame, daily_counts: pd.Series, first_week: int, horizon: int
) -> DataFrame:
    """Compute ``forecast_units`` per category and ``week`` from ``first_week`` on, fitting on all earlier ``units``.

    After a category's first week, its missing weeks are zero-filled if ``daily_counts`` covers them. Each
    category has one row per week, so its task stays small regardless of sales volume.
    """
    observed_weeks = np.unique(week_numbers(daily_counts.index))
    forecast_weeks = np.arange(first_week, first_week + horizon)

    def forecast_category(pdf: pd.DataFrame) -> pd.DataFrame:
        train_weeks = observed_weeks[
            (observed_weeks >= pdf["week"].min()) & (observed_weeks < first_week)
        ]
        units = (
            pdf.set_index("week")["units"]
            .reindex(train_weeks, fill_value=0)
            .to_numpy(float)
        )
        predicted = forecast_weekly_series(train_weeks, units, forecast_weeks)
        return pd.DataFrame(
            {
                "category": pdf["category"].iloc[0],
                "week": forecast_weeks,
                "forecast_units": predicted,
            }
        )

    by_category = (
        weekly_df.where(F.col("week") < first_week)
        .select("category", "week", "units")
        .groupBy("category")
    )
    return by_category.applyInPandas(
        forecast_category, "category string, week int, forecast_units double"
    )


def _first_incomplete_week(last_day: datetime.date | None) -> int:
    return (
        int(week_numbers(np.datetime64(last_day, "D").astype(int) + 1))
        if last_day
        else 0
    )


def forecast_demand(
    star: Star, horizon: int = 8, as_of: datetime.date | None = None
) -> DataFrame:
    """Forecast the ``horizon`` weeks following the last week that is complete on ``as_of``.

    ``as_of`` defaults to the last regular trading day, which is robust to a few misdated sales.
    """
    daily_counts = observed_days(star.facts.where("quantity > 0"))
    first_week = _first_incomplete_week(as_of or last_regular_trading_day(daily_counts))
    forecast_df = forecast(weekly_units(star), daily_counts, first_week, horizon)
    return forecast_df.selectExpr("category", _WEEK_START, "forecast_units")


def backtest_demand(star: Star, horizon: int = 8) -> DataFrame:
    """Hold out the last ``horizon`` complete weeks and return their forecast and actual units."""
    weekly_df = materialize(weekly_units(star))
    first_week = (
        _first_incomplete_week(weekly_df.agg(F.max("last_sale")).first()[0]) - horizon
    )
    train_df = star.facts.where(
        f"quantity > 0 AND unix_date(sale_date) < {first_week * 7 - 3}"
    )
    joined_df = forecast(weekly_df, observed_days(train_df), first_week, horizon).join(
        weekly_df, ["category", "week"], "left"
    )
    return joined_df.selectExpr(
        "category", _WEEK_START, "coalesce(units, 0) AS actual_units", "forecast_units"
    )
