"""The three standard reports and related queries.

Facts are pre-aggregated by one or two keys before they are joined to a dimension. Partial aggregation reduces
skewed keys (such as a product or outlet with a third of all sales) before the first shuffle, and no dimension
has to fit in memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.functions.money import (
    line_amount,
    sum_columns,
    total_quantity,
    total_sales,
)
from tillstar.operators.joins import Lookup, look_up, union_all
from tillstar.operators.ordering import rank_within
from tillstar.operators.picking import max_rows_per_group
from tillstar.schema import DATES, DIMENSION_TABLES, PRODUCTS, RETAILERS, Star, Table
from tillstar.scratch import materialize
from tillstar.sources.tables import save_table

# Products are ranked within each retail chain and category.
RETAILER_CATEGORY_KEYS = ("retailer_name", "category")
RETAILER_CATEGORY_PRODUCT_KEYS = (*RETAILER_CATEGORY_KEYS, "product_name")


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls last, as SQL databases do. Strings sort by code point."""
    return df.orderBy(*(F.asc_nulls_last(key) for key in keys))


def sort_by_measure(df: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Sort by the measure in descending order."""
    return df.orderBy(F.desc(measure), *(F.asc_nulls_last(key) for key in tie_breakers))


def filter_facts_by_known_dates(star: Star) -> DataFrame:
    """Return facts whose date is in the date dimension, which has one key per day and so is safe to broadcast."""
    return star.facts.join(
        F.broadcast(star.dates.select("sale_date")), "sale_date", "left_semi"
    )


def sales_by_product(star: Star) -> DataFrame:
    """Sum revenue per product name, highest first. Products that share a name are combined."""
    sales_by_id_df = star.facts.groupBy("product_id").agg(total_sales())
    sales_by_name_df = (
        sales_by_id_df.join(star.products, "product_id")
        .groupBy("name")
        .agg(*sum_columns("total_sales"))
    )
    return sort_by_measure(sales_by_name_df, "total_sales", "name")


def sales_by_outlet(star: Star) -> DataFrame:
    """Sum revenue per row of the retailer dimension, highest first. Outlets without sales get 0."""
    sales_df = star.facts.groupBy("retailer_id").agg(total_sales())
    all_outlets_df = (
        star.retailers.select("retailer_id")
        .join(sales_df, "retailer_id", "left")
        .fillna(0, "total_sales")
    )
    return sort_by_measure(all_outlets_df, "total_sales", "retailer_id")


def sales_by_month_channel(star: Star) -> DataFrame:
    """Sum revenue and units per month number and channel, combining the same month across years."""
    report_df = (
        filter_facts_by_known_dates(star)
        .groupBy(F.month("sale_date").alias("month"), "retailer_id")
        .agg(total_sales(), total_quantity())
        .join(star.retailers, "retailer_id")
        .groupBy("month", "channel")
        .agg(*sum_columns("total_sales", "total_quantity"))
    )
    return sort_by_keys(report_df, "month", "channel")


def sales_by_retailer_category_product(star: Star) -> DataFrame:
    """Sum revenue per retailer name, category and product name."""
    return (
        star.facts.groupBy("product_id", "retailer_id")
        .agg(total_sales())
        .join(star.retailers.withColumnRenamed("name", "retailer_name"), "retailer_id")
        .join(star.products.withColumnRenamed("name", "product_name"), "product_id")
        .groupBy(*RETAILER_CATEGORY_PRODUCT_KEYS)
        .agg(*sum_columns("total_sales"))
    )


def top_products(star: Star) -> DataFrame:
    """Return each retailer's best seller by revenue in each category, including ties."""
    return sort_by_keys(
        max_rows_per_group(
            sales_by_retailer_category_product(star),
            RETAILER_CATEGORY_KEYS,
            "total_sales",
        ),
        *RETAILER_CATEGORY_PRODUCT_KEYS,
    )


STANDARD_REPORTS = {
    "sales_by_product": sales_by_product,
    "sales_by_month_channel": sales_by_month_channel,
    "top_products": top_products,
}


def save_reports(star: Star, output_dir: str) -> dict[str, DataFrame]:
    """Write each standard report to a new subdirectory, sorted across part files, and return the saved tables."""
    save_actions = (
        partial(save_table, build_report(star), f"{output_dir}/{name}")
        for name, build_report in STANDARD_REPORTS.items()
    )
    return dict(
        zip(STANDARD_REPORTS, run_concurrently(star.facts.sparkSession, save_actions))
    )


def rank_products(star: Star) -> DataFrame:
    """Compute each product's ``sales_rank`` by revenue within its retailer and category."""
    return rank_within(
        sales_by_retailer_category_product(star),
        "sales_rank",
        RETAILER_CATEGORY_KEYS,
        "total_sales",
    )


def compare_best_sellers(old_star: Star, new_star: Star) -> DataFrame:
    """Label the best sellers of two snapshots as ``kept``, ``gained`` or ``lost``, with their revenue in both."""
    stars_by_measure = {"old_sales": old_star, "new_sales": new_star}
    totals_df = union_all(
        sales_by_retailer_category_product(star).withColumnRenamed("total_sales", name)
        for name, star in stars_by_measure.items()
    )
    comparison_df = materialize(
        totals_df.groupBy(*RETAILER_CATEGORY_PRODUCT_KEYS).agg(
            *sum_columns(*stars_by_measure)
        )
    )

    def get_best_sellers(measure: str, unmatched_status: str) -> DataFrame:
        return max_rows_per_group(
            comparison_df.dropna(subset=measure), RETAILER_CATEGORY_KEYS, measure
        ).withColumn("status", F.lit(unmatched_status))

    return (
        union_all(
            [
                get_best_sellers("old_sales", "lost"),
                get_best_sellers("new_sales", "gained"),
            ]
        )
        .groupBy(*RETAILER_CATEGORY_PRODUCT_KEYS, *stars_by_measure)
        .agg(
            F.when(F.count("*") == 2, "kept").otherwise(F.min("status")).alias("status")
        )
        .select(*RETAILER_CATEGORY_PRODUCT_KEYS, "status", *stars_by_measure)
    )


def join_dimensions(star: Star, *dimensions: Table, how: str = "inner") -> DataFrame:
    """Join the facts to the given dimensions. Unmatched facts are retained only if ``how`` is ``left``."""
    dimension_dfs = {
        PRODUCTS: star.products.withColumnRenamed("name", "product_name"),
        RETAILERS: star.retailers.withColumnRenamed("name", "retailer_name"),
        DATES: star.dates,
    }
    lookups = (Lookup(dimension_dfs[table], [table.key], how) for table in dimensions)
    attribute_columns = (
        name
        for table in dimensions
        for name in dimension_dfs[table].columns[1 : len(table.columns)]
    )
    return look_up(star.facts, *lookups, spread_by="sale_id").select(
        *star.facts.columns, *attribute_columns
    )


def sales_detail(star: Star) -> DataFrame:
    """Return one denormalized row per sale with all stored attributes, the measures and ``line_amount``."""
    return join_dimensions(star, *DIMENSION_TABLES).select(
        "sale_id",
        *("product_name", "brand", "category"),
        *("retailer_name", "channel", "location"),
        *DATES.columns,
        *("quantity", "price", line_amount().alias("line_amount")),
    )
