"""Impute sales during outlet reporting outages to estimate total market revenue."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import year_and_month
from tillstar.functions.money import sale_count, sum_columns, total_sales
from tillstar.models.trading import observed_days
from tillstar.operators.joins import Lookup, look_up, union_all
from tillstar.schema import Star
from tillstar.scratch import materialize

# Additive smoothing: this daily pseudocount makes activity near uniform where other outlets sell little or nothing.
EVEN_DAILY_SALES = 0.1
# Prices above this multiple of the product's geometric mean price are not extrapolated.
PRICE_OUTLIER_FACTOR = 10
# Start and end day columns for an outlet's full active span and for one of its reporting gaps.
_PERIODS = {
    "in_span": ("span_start", "span_end"),
    "in_pause": ("first_day", "last_day"),
}


def _calendar(facts_df: DataFrame) -> DataFrame:
    """Return the observed dates with a ``day`` index and a monthly ``period`` index. The date range bounds the size."""
    dates = observed_days(facts_df).index.to_numpy().astype("datetime64[D]")
    periods = np.unique(dates.astype("datetime64[M]"), return_inverse=True)[1]
    calendar_table = pa.table(
        {"sale_date": dates, "day": np.arange(len(dates)), "period": periods}
    )
    return facts_df.sparkSession.createDataFrame(calendar_table).select(
        "*", *year_and_month()
    )


def _daily_outlet_sales(star: Star) -> DataFrame:
    """Aggregate sales by outlet, category and day. ``plausible_sales`` uses the geometric mean for outlier prices."""
    mean_prices_df = star.facts.groupBy("product_id").agg(
        F.exp(F.avg(F.log("price"))).alias("usual_price")
    )
    products_df = materialize(
        mean_prices_df.join(
            star.products.select("product_id", "category"), "product_id", "left"
        )
    )
    dated_df = star.facts.dropna(subset="sale_date")
    sales_df = look_up(
        dated_df, Lookup(products_df, ["product_id"], "left"), spread_by="sale_id"
    )
    adjusted_revenue = F.expr(
        f"sum(quantity * if(price > {PRICE_OUTLIER_FACTOR} * usual_price, usual_price, price))"
    )
    return sales_df.groupBy("retailer_id", "category", "sale_date").agg(
        sale_count(), total_sales(), adjusted_revenue.alias("plausible_sales")
    )


def _with_running_total(df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Add the category's totals over each row's active span (``in_span``) and reporting gap (``in_pause``).

    ``steps_df`` is a sparse daily series: ``on_day`` is the value on a listed day, and ``after`` is the daily value
    until the next one. It must include every period boundary day. Each total is the difference of two cumulative
    sums, regardless of the period's length.
    """
    window = Window.partitionBy("category").orderBy("day")
    step_total = F.col("on_day") + F.col("after") * (
        F.lead("day").over(window) - F.col("day") - 1
    )
    totals_df = materialize(
        steps_df.withColumn("until_next", F.coalesce(step_total, F.lit(0.0)))
        .withColumn("before", F.sum("until_next").over(window) - F.col("until_next"))
        .selectExpr(
            "category", "day", "struct(before, before + on_day AS through) AS reading"
        )
    )
    day_cols = sorted({col for period in _PERIODS.values() for col in period})
    lookups = (
        Lookup(
            totals_df.toDF("category", col, f"at_{col}"),
            ["category", col],
            nulls_match=True,
        )
        for col in day_cols
    )
    differences = (
        f"at_{end}.through - at_{start}.before AS {name}"
        for name, (start, end) in _PERIODS.items()
    )
    return look_up(df, *lookups, spread_by="retailer_id").selectExpr(
        *df.columns, *differences
    )


def _period_boundary_days(df: DataFrame) -> DataFrame:
    return df.select(
        "category",
        F.explode(F.array(*_PERIODS["in_span"], *_PERIODS["in_pause"])).alias("day"),
    )


def _detect_reporting_outages(
    daily_df: DataFrame,
    outlet_stats_df: DataFrame,
    min_days: int,
    false_alarm_rate: float,
) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each outlet's statistically significant reporting gaps."""
    previous_day = F.lag("day").over(Window.partitionBy("retailer_id").orderBy("day"))
    gaps_df = materialize(
        daily_df.select("retailer_id", "day")
        .distinct()
        .select(
            "retailer_id",
            (previous_day + 1).alias("first_day"),
            (F.col("day") - 1).alias("last_day"),
        )
        .filter(F.expr("last_day - first_day + 1") >= min_days)
        .join(outlet_stats_df, "retailer_id")
    )
    market_df = (
        union_all(
            [
                daily_df.select("category", "day", "sale_count"),
                _period_boundary_days(gaps_df),
            ]
        )
        .groupBy("category", "day")
        .agg(
            (F.coalesce(F.sum("sale_count"), F.lit(0)) + EVEN_DAILY_SALES).alias(
                "on_day"
            )
        )
        .withColumn("after", F.lit(EVEN_DAILY_SALES))
    )
    # Log probability that all of the outlet's sales fall outside the gap by chance. An outlet has about as
    # many gaps as sales, so the Bonferroni correction uses its sale count as the number of tests.
    log_p_value = F.expr(
        "sum(sale_count * ln(1 - in_pause / (in_span - sale_count))) + ln(sum(sale_count))"
    )
    return (
        _with_running_total(gaps_df, market_df)
        .groupBy("retailer_id", "first_day", "last_day")
        .agg(log_p_value.alias("luck"))
        .filter(F.col("luck") <= math.log(false_alarm_rate))
        .drop("luck")
    )


def _category_activity_index(
    daily_df: DataFrame,
    outlet_stats_df: DataFrame,
    outages_df: DataFrame,
    monthly_outages_df: DataFrame,
) -> DataFrame:
    """Compute each category's daily sale count relative to the baseline rate of the outlets reporting that day."""
    outage_days_df = outages_df.groupBy("retailer_id").agg(
        F.expr("sum(last_day - first_day + 1) AS silent_days")
    )
    rates_df = outlet_stats_df.join(outage_days_df, "retailer_id", "left").withColumn(
        "rate",
        F.expr("sale_count / (span_end - span_start + 1 - coalesce(silent_days, 0))"),
    )

    def build_rate_changes(df: DataFrame, start: str, stop: str) -> DataFrame:
        changes = f"array(struct({start} AS day, rate AS change), struct({stop} AS day, -rate AS change))"
        return df.selectExpr("category", f"inline({changes})")

    events = [
        daily_df.dropna(subset="retailer_id").select("category", "day", "sale_count"),
        build_rate_changes(rates_df, "span_start", "span_end + 1"),
        build_rate_changes(
            rates_df.join(outages_df, "retailer_id"), "last_day + 1", "first_day"
        ),
        _period_boundary_days(monthly_outages_df),
    ]
    baseline = (
        F.sum("change").over(Window.partitionBy("category").orderBy("day"))
        + EVEN_DAILY_SALES
    )
    index_cols = {
        "on_day": (F.col("sale_count") + EVEN_DAILY_SALES) / baseline,
        "after": EVEN_DAILY_SALES / baseline,
    }
    return (
        union_all(events)
        .groupBy("category", "day")
        .agg(*sum_columns("sale_count", "change"))
        .fillna(0)
        .withColumns(index_cols)
    )


def _estimate_unreported_revenue(
    daily_df: DataFrame, calendar_df: DataFrame, min_days: int, false_alarm_rate: float
) -> DataFrame:
    """Estimate ``unreported_sales`` for each outlet outage, by category and month."""
    spans_df = daily_df.groupBy("retailer_id").agg(
        F.min("day").alias("span_start"), F.max("day").alias("span_end")
    )
    totals_df = daily_df.groupBy("retailer_id", "category").agg(
        *sum_columns("sale_count", "plausible_sales")
    )
    outlet_stats_df = materialize(totals_df.join(spans_df, "retailer_id"))
    outages_df = materialize(
        _detect_reporting_outages(daily_df, outlet_stats_df, min_days, false_alarm_rate)
    )

    months_df = calendar_df.groupBy("period", "year", "month").agg(
        F.min("day").alias("opens"), F.max("day").alias("closes")
    )
    monthly_outages_df = materialize(
        outages_df.join(
            F.broadcast(
                calendar_df.selectExpr("day AS first_day", "period AS first_period")
            ),
            "first_day",
        )
        .join(
            F.broadcast(
                calendar_df.selectExpr("day AS last_day", "period AS last_period")
            ),
            "last_day",
        )
        .withColumn("period", F.explode(F.sequence("first_period", "last_period")))
        .join(F.broadcast(months_df), "period")
        .withColumns(
            {
                "first_day": F.greatest("first_day", "opens"),
                "last_day": F.least("last_day", "closes"),
            }
        )
        .select(*outages_df.columns, "year", "month")
        .join(outlet_stats_df, "retailer_id")
    )
    activity_df = _with_running_total(
        monthly_outages_df,
        _category_activity_index(
            daily_df, outlet_stats_df, outages_df, monthly_outages_df
        ),
    )
    reported_activity = F.col("in_span") - F.sum("in_pause").over(
        Window.partitionBy("retailer_id", "category")
    )
    estimate = F.col("plausible_sales") * F.col("in_pause") / reported_activity
    return activity_df.select(
        "retailer_id", "category", "year", "month", estimate.alias("unreported_sales")
    )


def estimate_total_market(
    star: Star, min_days: int = 7, false_alarm_rate: float = 0.01
) -> DataFrame:
    """Return reported, imputed and total revenue by month, channel and category.

    A reporting gap of at least ``min_days`` is an outage if it would occur by chance in fewer than
    ``false_alarm_rate`` of outlets, given the seasonality of the outlet's categories. During an outage, the
    outlet's sales in each category are assumed to track those of the outlets still reporting. If there are none,
    its own baseline rate is used.
    """
    calendar_df = _calendar(star.facts)
    daily_df = materialize(
        _daily_outlet_sales(star).join(F.broadcast(calendar_df), "sale_date")
    )
    reported_df = daily_df.select(
        "retailer_id",
        "category",
        "year",
        "month",
        F.col("total_sales").alias("reported_sales"),
    )
    return (
        union_all(
            [
                reported_df,
                _estimate_unreported_revenue(
                    daily_df, calendar_df, min_days, false_alarm_rate
                ),
            ]
        )
        .groupBy("retailer_id", "category", "year", "month")
        .agg(*sum_columns("reported_sales", "unreported_sales"))
        .join(star.retailers, "retailer_id", "left")
        .groupBy("year", "month", "channel", "category")
        .agg(
            F.count("unreported_sales").alias("silent_outlets"),
            *sum_columns("reported_sales", "unreported_sales"),
        )
        .fillna(0)
        .withColumn("completed_sales", F.expr("reported_sales + unreported_sales"))
    )
