"""Detect days on which an outlet's or category's sales are far above or below the expected level."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.reports import join_dimensions
from tillstar.functions.money import cast_decimals_to_double, sale_count, total_sales
from tillstar.models.day_scores import market_calendar, score_days
from tillstar.models.trading import observed_days
from tillstar.operators.joins import repartition_for_fanout, union_all
from tillstar.schema import PRODUCTS, Star

SERIES_KEYS = ("retailer_id", "category")
_SCORED_SCHEMA = (
    "day bigint, days bigint, sale_count bigint, expected_count double, total_sales double, expected_sales double, "
    "measure string, score double, retailer_id bigint, category string"
)


def _build_daily_series(star: Star) -> DataFrame:
    measures = (sale_count(), total_sales())
    day = F.unix_date("sale_date").alias("day")
    outlets = (
        star.facts.dropna(subset="retailer_id")
        .groupBy("retailer_id", day)
        .agg(*measures)
    )
    categories = join_dimensions(star, PRODUCTS).groupBy("category", day).agg(*measures)
    return cast_decimals_to_double(
        union_all([outlets, categories]).dropna(subset="day")
    )


def detect_daily_anomalies(star: Star, threshold: float = 4.0) -> DataFrame:
    """Return the days with an absolute ``score`` of at least ``threshold`` for each outlet and category.

    Revenue is the sale count times the average ticket. Both are scored, and ``measure`` names the more
    anomalous: missing or duplicate loads show up in ``sale_count``, misparsed prices and refunds in ``ticket``.
    A gap of several ``days`` between two sales is scored as a single ``silence`` row, dated by its first day.

    Every series uses the same model, however sparse. A series has one row per day, so each group stays small.
    """
    calendar = market_calendar(observed_days(star.facts))

    def score_series(daily_sales: pa.Table) -> pa.Table:
        scored = score_days(
            calendar, daily_sales.drop_columns(SERIES_KEYS).to_pandas(), threshold
        )
        columns = {name: pa.array(values) for name, values in scored.items()}
        return pa.table(
            columns
            | {
                name: pa.repeat(daily_sales[name][0], len(scored))
                for name in SERIES_KEYS
            }
        )

    return (
        repartition_for_fanout(_build_daily_series(star), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .applyInArrow(score_series, _SCORED_SCHEMA)
        .selectExpr(
            "nvl2(retailer_id, 'outlet', 'category') AS scope",
            *SERIES_KEYS,
            "date_from_unix_date(day) AS sale_date",
            *(
                "days",
                "sale_count",
                "expected_count",
                "total_sales",
                "expected_sales",
                "measure",
                "score",
            ),
            "if(score > 0, 'high', 'low') AS direction",
        )
    )
