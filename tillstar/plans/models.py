"""Jobs for product and outlet matching, forecasting and other sales models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics.reports import top_products
from tillstar.matching import products, retailers
from tillstar.models import (
    anomalies,
    assortment,
    categories,
    demand,
    prices,
    segments,
    unreported,
)
from tillstar.operators.cleaning import filter_valid_rows, valid_sales
from tillstar.plans.base import job
from tillstar.schema import FACTS, PRODUCTS, RETAILERS
from tillstar.sources.tables import read_feed, read_star, read_table


@job
def double_reported_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of outlets that report largely the same sales, which would double-count revenue."""
    return retailers.find_duplicate_outlets(read_table(spark, data_dir, FACTS))


@job
def retailer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outlets by chain name, allowing for typos and differences in case and whitespace."""
    return retailers.group_similar_names(read_table(spark, data_dir, RETAILERS))


@job
def top_products_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-selling products, treating all spellings of a chain's name as one retailer."""
    star = read_star(spark, data_dir)
    return top_products(
        star._replace(retailers=retailers.with_chain_names(star.retailers))
    )


@job
def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's product IDs across name and ID changes, and compute each group's revenue."""
    return products.group_product_ids(valid_sales(read_feed(spark, data_dir)))


@job
def match_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct feed product to a warehouse product, if any, allowing for spelling variants and renames."""
    return products.match_products(
        filter_valid_rows(read_feed(spark, data_dir)),
        read_table(spark, data_dir, PRODUCTS),
    )


@job
def respell_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with matched products standardized to the warehouse spelling, ready to append."""
    sales = filter_valid_rows(read_feed(spark, data_dir))
    return products.with_catalogue_spelling(
        sales, read_table(spark, data_dir, PRODUCTS), drop_repeats=True
    )


@job
def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category, controlling for changes in product mix."""
    return prices.category_price_index(read_star(spark, data_dir))


@job
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per sale for each category."""
    return prices.price_elasticity(read_star(spark, data_dir))


@job
def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and for a 20% holdout set used to measure accuracy."""
    catalogue = read_table(spark, data_dir, PRODUCTS).withColumn(
        "held_out", F.col("category").isNotNull()
    )
    is_training = F.expr("category IS NOT NULL AND product_id % 5 != 0")
    predictions = categories.predict_categories(
        catalogue.filter(is_training), catalogue.filter(~is_training).drop("category")
    )
    return predictions.select("product_id", "held_out", "predicted_category")


@job
def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecast against actual units per category over the last eight complete weeks."""
    return demand.backtest_demand(read_star(spark, data_dir))


@job
def forecast_coming_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per category for the eight weeks after the last complete week."""
    return demand.forecast_demand(read_star(spark, data_dir))


@job
def retailer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into six segments by category mix."""
    return segments.retailer_segments(read_star(spark, data_dir))


@job
def recommend_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per outlet from sales before July 2022, and flag those it sold later."""
    join_keys = ["retailer_id", "product_id"]
    facts = read_table(spark, data_dir, FACTS).filter("quantity > 0")
    is_training = F.col("sale_date") < F.lit("2022-07-01").cast("date")
    holdout = (
        facts.filter(~is_training)
        .select(*join_keys)
        .distinct()
        .withColumn("sold_later", F.lit(True))
    )
    evaluated = (
        assortment.recommend_products(facts.filter(is_training))
        .join(holdout, join_keys, "left")
        .fillna(False)
    )
    return evaluated.select("retailer_id", "position", "product_id", "sold_later")


@job
def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an outlet or category deviates from its weekday and seasonal pattern."""
    return anomalies.detect_daily_anomalies(read_star(spark, data_dir))


@job
def estimate_unreported_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market totals per month, channel and category, imputing sales for non-reporting outlets."""
    return unreported.estimate_total_market(read_star(spark, data_dir))
