"""Market breakdowns by category, channel, brand and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import year_and_month
from tillstar.functions.money import (
    line_amount,
    safe_divide,
    sale_count,
    sum_columns,
    total_quantity,
    total_sales,
)
from tillstar.operators.joins import Lookup, look_up
from tillstar.operators.ordering import rank_within, running_totals
from tillstar.schema import Star
from tillstar.scratch import materialize


def sales_cube(star: Star) -> DataFrame:
    """Cube sales by category, channel and location. Grouping flags distinguish subtotals from null values.

    Facts are pre-aggregated to the cube's finest grain, so its eightfold row expansion applies only to aggregates.
    """
    grouping_flags = {
        "category": "all_categories",
        "channel": "all_channels",
        "location": "all_locations",
    }
    measures = sum_columns("sale_count", "total_quantity", "total_sales")
    return (
        star.facts.groupBy("product_id", "retailer_id")
        .agg(sale_count(), total_quantity(), total_sales())
        .join(star.retailers, "retailer_id")
        .join(star.products, "product_id")
        .groupBy(*grouping_flags)
        .agg(*measures)
        .cube(*grouping_flags)
        .agg(
            *(
                (F.grouping(name) == 1).alias(flag)
                for name, flag in grouping_flags.items()
            ),
            *measures,
        )
    )


def brand_shares(star: Star) -> DataFrame:
    """Compute each brand's revenue share and rank per category and quarter."""
    market_keys = ["year", "quarter", "category"]
    brand_sales_df = materialize(
        star.facts.dropna(subset="sale_date")
        .groupBy(
            "product_id",
            F.year("sale_date").alias("year"),
            F.quarter("sale_date").alias("quarter"),
        )
        .agg(total_sales())
        .join(star.products, "product_id")
        .groupBy(*market_keys, "brand")
        .agg(*sum_columns("total_sales"))
    )
    market_totals_df = brand_sales_df.groupBy(*market_keys).agg(
        F.sum("total_sales").alias("market_sales")
    )
    shares_df = look_up(
        brand_sales_df,
        Lookup(market_totals_df, market_keys, nulls_match=True),
        spread_by="brand",
    ).select(
        *brand_sales_df.columns,
        safe_divide("total_sales", "market_sales").alias("market_share"),
    )
    return rank_within(shares_df, "brand_rank", market_keys, "total_sales")


def classify_products_abc(
    facts_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the cumulative share of higher-ranked products.

    A product is ``A`` if that share is below ``a_percent``, ``B`` if it is below ``b_percent``, otherwise ``C``.
    """
    product_sales_df = materialize(
        facts_df.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(total_sales())
        .filter("total_sales > 0")
    )
    sort_keys = [F.desc("total_sales"), "product_id"]
    ranked_df = running_totals(
        product_sales_df,
        [],
        sort_keys,
        position=F.lit(1),
        cumulative=F.col("total_sales"),
    )
    preceding_sales_x100 = (F.col("cumulative") - F.col("total_sales")) * 100
    grand_total = F.col("everything")
    abc_class = (
        F.when(preceding_sales_x100 < grand_total * a_percent, "A")
        .when(preceding_sales_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.withColumn(
        "everything", product_sales_df.agg(F.sum("total_sales")).scalar()
    ).select(
        "product_id",
        "position",
        "total_sales",
        safe_divide("cumulative", "everything").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def product_distribution(facts_df: DataFrame) -> DataFrame:
    """Compute the monthly share of outlets selling each product, both unweighted and weighted by outlet revenue."""
    month_keys = ["year", "month"]
    sales_df = (
        facts_df.dropna(subset=["product_id", "retailer_id", "sale_date"])
        .filter("quantity > 0 AND price > 0")
        .select("*", *year_and_month())
    )
    outlet_sales_df = materialize(
        sales_df.groupBy("retailer_id", *month_keys).agg(
            total_sales().alias("outlet_sales")
        )
    )
    # One row per calendar month, so safe to broadcast.
    market_totals_df = outlet_sales_df.groupBy(*month_keys).agg(
        F.count("*").alias("all_outlets"), F.sum("outlet_sales").alias("all_sales")
    )
    listings_df = sales_df.select("product_id", "retailer_id", *month_keys).distinct()
    return (
        listings_df.join(outlet_sales_df, ["retailer_id", *month_keys])
        .groupBy("product_id", *month_keys)
        .agg(F.count("*").alias("retailer_count"), *sum_columns("outlet_sales"))
        .join(F.broadcast(market_totals_df), month_keys)
        .select(
            "product_id",
            *month_keys,
            "retailer_count",
            safe_divide("retailer_count", "all_outlets").alias("numeric_distribution"),
            safe_divide("outlet_sales", "all_sales").alias("weighted_distribution"),
        )
    )


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year revenue change.

    Products sold in both years contribute ``volume_effect`` (the change in units at the prior year's average
    price) and ``price_effect`` (the remainder). Other products contribute ``new_products`` and
    ``lost_products``, and facts with a negative quantity contribute ``returns_effect``. The five components sum to
    ``total_sales - prior_sales``. A new or discontinued category counts as 0 in the year it has no sales.
    The warehouse's first year is omitted because it has no prior year.
    """
    is_sale = F.col("quantity") > 0
    amount = line_amount()
    yearly_df = materialize(
        star.facts.dropna(subset="sale_date")
        .groupBy("product_id", F.year("sale_date").alias("sold_in"))
        .agg(
            F.sum(F.when(is_sale, amount)).alias("sales"),
            F.sum(F.when(is_sale, F.col("quantity"))).alias("units"),
            F.sum(F.when(~is_sale, amount)).alias("returns"),
        )
    )
    year_pivot_aggs = (
        F.expr(
            f"max(if(year {operator} sold_in, {measure}, NULL)) AS {prefix}_{measure}"
        )
        for prefix, operator in (("new", "="), ("old", ">"))
        for measure in ("sales", "units", "returns")
    )
    first_year, last_year = (
        yearly_df.agg(agg_func("sold_in")).scalar() for agg_func in (F.min, F.max)
    )
    volume_effect_expr = "double(old_sales) * (new_units - old_units) / old_units"
    bridge_exprs = {
        "prior_sales": "nvl(old_sales, 0) + nvl(old_returns, 0)",
        "volume_effect": volume_effect_expr,
        "price_effect": f"new_sales - old_sales - {volume_effect_expr}",
        "new_products": "if(old_sales IS NULL, new_sales, 0)",
        "lost_products": "if(new_sales IS NULL, 0 - old_sales, 0)",
        "returns_effect": "nvl(new_returns, 0) - nvl(old_returns, 0)",
        "total_sales": "nvl(new_sales, 0) + nvl(new_returns, 0)",
    }
    return (
        yearly_df.withColumn(
            "year", F.explode(F.array("sold_in", F.col("sold_in") + 1))
        )
        .filter((F.col("year") > first_year) & (F.col("year") <= last_year))
        .groupBy("product_id", "year")
        .agg(*year_pivot_aggs)
        .join(star.products, "product_id")
        .groupBy("category", "year")
        .agg(
            *(
                F.expr(f"nvl(sum({expr}), 0) AS {name}")
                for name, expr in bridge_exprs.items()
            )
        )
    )
