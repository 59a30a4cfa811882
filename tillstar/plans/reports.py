"""Warehouse reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import estimates, market, periods, reports
from tillstar.functions import money
from tillstar.plans.base import job
from tillstar.schema import DATES, FACTS, PRODUCTS, RETAILERS
from tillstar.scratch import scratch_path
from tillstar.sources.tables import read_star, read_table, save_table


@job
def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product name, highest first."""
    return reports.sales_by_product(read_star(spark, data_dir))


@job
def sales_by_month_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units by month number and sales channel."""
    return reports.sales_by_month_channel(read_star(spark, data_dir))


@job
def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-selling product per retailer and category, including ties."""
    return reports.top_products(read_star(spark, data_dir))


@job
def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each retailer and category."""
    return reports.rank_products(read_star(spark, data_dir))


@job
def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to the product dimension."""
    return reports.join_dimensions(read_star(spark, data_dir), PRODUCTS)


@job
def join_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to the retailer dimension."""
    return reports.join_dimensions(read_star(spark, data_dir), RETAILERS)


@job
def join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to the stored date dimension."""
    return reports.join_dimensions(read_star(spark, data_dir), DATES)


@job
def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each sale."""
    return read_table(spark, data_dir, FACTS).select(
        "sale_id", money.line_amount().alias("line_amount")
    )


@job
def outlets_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outlets sorted by revenue, highest first."""
    return reports.sales_by_outlet(read_star(spark, data_dir))


@job
def outlet_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outlets sorted by channel and location, nulls last."""
    return reports.sort_by_keys(
        read_table(spark, data_dir, RETAILERS), "channel", "location", "retailer_id"
    )


@job
def export_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one denormalized row per sale, partitioned by year and month, and return the written rows."""
    detail = reports.sales_detail(read_star(spark, data_dir))
    return save_table(
        detail, scratch_path(spark, "sales_detail"), split_by=["year", "month"]
    )


@job
def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and active outlets per channel by month, quarter, year and all time."""
    return periods.calendar_rollup(read_star(spark, data_dir))


@job
def weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and ISO week, zero-filling weeks with no sales."""
    return periods.weekly_category_sales(read_star(spark, data_dir))


@job
def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per category and channel year over year, with year-to-date totals."""
    return periods.year_over_year(read_star(spark, data_dir))


@job
def retailer_moving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per outlet, with rolling and cumulative totals."""
    return periods.rolling_sales(read_table(spark, data_dir, FACTS))


@job
def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per retailer and channel, pivoted by weekday."""
    return periods.weekday_profile(read_star(spark, data_dir))


@job
def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price change per outlet and product."""
    return periods.price_changes(read_table(spark, data_dir, FACTS))


@job
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over category, channel and location, with all subtotals."""
    return market.sales_cube(read_star(spark, data_dir))


@job
def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's quarterly market share and rank within its category."""
    return market.brand_shares(read_star(spark, data_dir))


@job
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes."""
    return market.classify_products_abc(read_table(spark, data_dir, FACTS))


@job
def product_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly distribution as an unweighted and a weighted share of outlets."""
    return market.product_distribution(read_table(spark, data_dir, FACTS))


@job
def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price, new and lost products, and returns."""
    return market.revenue_bridge(read_star(spark, data_dir))


@job
def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per channel and month, and use them to estimate monthly and yearly distinct product counts."""
    sketches = save_table(
        estimates.build_assortment_sketches(read_star(spark, data_dir)),
        scratch_path(spark, "sketches"),
    )
    return estimates.estimate_assortment_counts(sketches)


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per category and year, for setting price bands."""
    return estimates.price_quantiles(read_star(spark, data_dir))


@job
def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 5% sample of sales, stratified by channel and month."""
    return estimates.stratified_sample(read_star(spark, data_dir))
