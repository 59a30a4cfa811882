"""Sales by calendar period. Window and array sizes are bounded by the number of days, weeks or months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.analytics.reports import filter_facts_by_known_dates
from tillstar.functions.calendar import WEEKDAYS, iso_year, week_start, year_and_month
from tillstar.functions.money import (
    safe_divide,
    sum_columns,
    total_quantity,
    total_sales,
)
from tillstar.schema import Star


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up revenue, units and active outlets per channel by month, with quarter, year and all-time subtotals."""
    periods = ["year", "quarter", "month"]
    outlet_monthly_df = (
        star.facts.dropna(subset="sale_date")
        .groupBy(
            "retailer_id", *year_and_month(), F.quarter("sale_date").alias("quarter")
        )
        .agg(total_sales(), total_quantity())
        .join(star.retailers, "retailer_id")
    )
    period_labels = (
        F.when(F.col(period).isNotNull(), period) for period in reversed(periods)
    )
    grouping_sets = [["channel", *periods[:depth]] for depth in range(len(periods) + 1)]
    return (
        outlet_monthly_df.groupingSets(grouping_sets, "channel", *periods)
        .agg(
            *sum_columns("total_sales", "total_quantity"),
            F.count_distinct("retailer_id").alias("retailer_count"),
        )
        .withColumn("period_level", F.coalesce(*period_labels, F.lit("all")))
        .select(
            "channel",
            "period_level",
            *periods,
            "total_sales",
            "total_quantity",
            "retailer_count",
        )
    )


def weekly_category_sales(star: Star) -> DataFrame:
    """Sum revenue and units per category and ISO week in the date dimension, zero-filling weeks without sales."""
    weekly_df = (
        filter_facts_by_known_dates(star)
        .groupBy("product_id", week_start("sale_date").alias("week_start"))
        .agg(total_sales(), total_quantity())
        .join(star.products, "product_id")
        .groupBy("category", "week_start")
        .agg(*sum_columns("total_sales", "total_quantity"))
    )
    week_entries = F.collect_list(
        F.struct("week_start", F.struct("total_sales", "total_quantity"))
    )
    return (
        weekly_df.groupBy("category")
        .agg(F.map_from_entries(week_entries).alias("sold"))
        .withColumn(
            "weeks", star.dates.agg(F.collect_set(week_start("sale_date"))).scalar()
        )
        .select("category", "sold", F.explode("weeks").alias("week_start"))
        .withColumn("sold", F.try_element_at("sold", "week_start"))
        .select("category", "week_start", "sold.*")
        .fillna(0)
        .withColumns(
            {"iso_year": iso_year("week_start"), "iso_week": F.weekofyear("week_start")}
        )
        .select(
            "category",
            "week_start",
            "iso_year",
            "iso_week",
            "total_sales",
            "total_quantity",
        )
    )


def year_over_year(star: Star) -> DataFrame:
    """Compute monthly revenue per category and channel, with year-to-date and same-month prior-year revenue."""
    monthly_df = (
        star.facts.dropna(subset="sale_date")
        .groupBy("product_id", "retailer_id", *year_and_month())
        .agg(total_sales())
        .join(star.retailers, "retailer_id")
        .join(star.products, "product_id")
        .groupBy("category", "channel", "year", "month")
        .agg(*sum_columns("total_sales"))
    )
    prior_year_window = (
        Window.partitionBy("category", "channel")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("category", "channel", "year").orderBy("month")
    return (
        monthly_df.withColumn(
            "prior_sales", F.max("total_sales").over(prior_year_window)
        )
        .select(
            *monthly_df.columns,
            F.sum("total_sales").over(ytd_window).alias("ytd_sales"),
            "prior_sales",
        )
        .withColumn("sales_ratio", safe_divide("total_sales", "prior_sales"))
    )


def rolling_sales(facts_df: DataFrame) -> DataFrame:
    """Compute each outlet's revenue per trading day, with trailing 7-day and 28-day totals and a running total."""
    outlet_day_keys = ["retailer_id", "sale_date"]
    outlet_window = Window.partitionBy("retailer_id").orderBy(F.unix_date("sale_date"))
    daily_df = (
        facts_df.dropna(subset=outlet_day_keys)
        .groupBy(*outlet_day_keys)
        .agg(total_sales().alias("day_sales"))
    )

    # Subtract cumulative sums: Spark recomputes a sliding frame for every row, but sums an expanding one incrementally.
    def cumulative_sales(days_ago: int) -> Column:
        return F.coalesce(
            F.sum("day_sales").over(
                outlet_window.rangeBetween(Window.unboundedPreceding, -days_ago)
            ),
            F.lit(0),
        )

    return daily_df.withColumns(
        {
            "sales_7d": cumulative_sales(0) - cumulative_sales(7),
            "sales_28d": cumulative_sales(0) - cumulative_sales(28),
            "running_sales": cumulative_sales(0),
        }
    )


def weekday_profile(star: Star) -> DataFrame:
    """Pivot revenue per retailer name and channel into one column per weekday."""
    weekday_aggs = (
        F.sum(
            F.when(F.col("weekday") == index, F.col("total_sales")).otherwise(0)
        ).alias(name.lower())
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        star.facts.dropna(subset="sale_date")
        .groupBy("retailer_id", F.weekday("sale_date").alias("weekday"))
        .agg(total_sales())
        .join(star.retailers, "retailer_id")
        .groupBy(F.col("name").alias("retailer_name"), "channel")
        .agg(*weekday_aggs, *sum_columns("total_sales"))
    )


def price_changes(facts_df: DataFrame) -> DataFrame:
    """Return the days on which a product's minimum price at an outlet differs from its previous sales day there."""
    listing_keys = ["product_id", "retailer_id"]
    listing_window = Window.partitionBy(*listing_keys).orderBy("sale_date")
    return (
        facts_df.dropna(subset=[*listing_keys, "sale_date"])
        .groupBy(*listing_keys, "sale_date")
        .agg(F.min("price").alias("price"))
        .withColumns(
            {
                "previous_date": F.lag("sale_date").over(listing_window),
                "previous_price": F.lag("price").over(listing_window),
            }
        )
        .filter("price != previous_price")
        .withColumn("price_ratio", safe_divide("price", "previous_price"))
    )
