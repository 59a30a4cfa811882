"""Price indices and price elasticity of demand, estimated from within-product variation only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sale_count, sum_columns
from tillstar.numeric import label_components
from tillstar.schema import Star


def price_elasticity(star: Star) -> DataFrame:
    """Estimate each category's elasticity as the within-product least-squares slope of log units on log price."""
    log_price = F.log("price")
    log_units = F.log("quantity")
    product_stats_df = (
        star.facts.where("quantity > 0 AND price > 0")
        .groupBy("product_id")
        .agg(
            sale_count(),
            F.regr_sxy(log_units, log_price).alias("xy"),
            F.regr_sxx(log_units, log_price).alias("xx"),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
        .where("price_varies")
    )
    slope = F.try_divide(F.sum("xy"), F.sum("xx"))
    elasticity = F.when(F.abs(slope) <= 1e-9, 0.0).otherwise(slope)
    return (
        product_stats_df.join(star.products, "product_id")
        .groupBy("category")
        .agg(
            *sum_columns("sale_count"),
            F.count("*").alias("product_count"),
            elasticity.alias("elasticity"),
        )
    )


def _normal_equations(product_prices_df: DataFrame) -> DataFrame:
    """Build each category's normal equations for the month effects, with product fixed effects eliminated.

    ``weight`` is the matrix entry at row ``period`` and column ``other``. Diagonal entries also carry the
    right-hand side, ``excess``, and the ``product_count``. Partial sums are computed per batch of products.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for category, group in (
            entry for batch in batches for entry in batch.groupby("category")
        ):
            sizes = group["periods"].map(len).to_numpy()
            product_idx = np.repeat(np.arange(len(group)), sizes)
            periods, month_idx = np.unique(
                np.concatenate(group["periods"].tolist()), return_inverse=True
            )
            log_prices = np.concatenate(group["log_prices"].tolist())
            rhs = np.bincount(
                month_idx,
                log_prices
                - (np.bincount(product_idx, log_prices) / sizes)[product_idx],
            )
            incidence = np.zeros((len(group), len(periods)))
            incidence[product_idx, month_idx] = 1
            weights = np.diag(incidence.sum(axis=0)) - (incidence.T / sizes) @ incidence
            row, column = np.nonzero((weights != 0) | np.eye(len(periods), dtype=bool))
            yield pd.DataFrame(
                {
                    "category": category,
                    "period": periods[row],
                    "other": periods[column],
                    "weight": weights[row, column],
                    "excess": rhs[row] * (row == column),
                    "product_count": np.bincount(month_idx)[row] * (row == column),
                }
            )

    schema = "category string, period int, other int, weight double, excess double, product_count bigint"
    partials_df = product_prices_df.sortWithinPartitions("category").mapInPandas(
        compute_partial_sums, schema
    )
    return partials_df.groupBy("category", "period", "other").agg(
        *sum_columns("weight", "excess", "product_count")
    )


def category_price_index(star: Star) -> DataFrame:
    """Compute a monthly price index per category (first month = 100), controlling for product mix.

    Fits log price = product effect + month effect. Products are aggregated in parallel, so a category's
    final task solves one equation per month regardless of its product count. The index is null for months
    that are not connected to the first month through a chain of shared products.
    """

    def solve_price_index(pdf: pd.DataFrame) -> pd.DataFrame:
        months = pdf[pdf["period"] == pdf["other"]].sort_values("period")
        row, column = (
            np.searchsorted(months["period"], pdf[name]) for name in ("period", "other")
        )
        weights = np.zeros((len(months), len(months)))
        weights[row, column] = pdf["weight"]
        linked = np.flatnonzero(label_components(row, column, len(months)) == 0)[1:]
        effects = np.full(len(months), np.nan)
        effects[0] = 0.0
        effects[linked] = np.linalg.solve(
            weights[np.ix_(linked, linked)], months["excess"].to_numpy()[linked]
        )
        return months[["category", "period", "product_count"]].assign(
            price_index=100 * np.exp(effects)
        )

    product_prices_df = (
        star.facts.where("sale_date IS NOT NULL AND price > 0")
        .groupBy(
            "product_id",
            F.expr("year(sale_date) * 12 + month(sale_date) - 1").alias("period"),
        )
        .agg(F.avg(F.log("price")).alias("log_price"))
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("period", "log_price")).alias("months"))
        .join(star.products.dropna(subset="category"), "product_id")
        .selectExpr(
            "category", "months.period AS periods", "months.log_price AS log_prices"
        )
    )
    return (
        _normal_equations(product_prices_df)
        .groupBy("category")
        .applyInPandas(
            solve_price_index,
            "category string, period int, product_count bigint, price_index double",
        )
        .withColumns(
            {"year": F.expr("int(period div 12)"), "month": F.col("period") % 12 + 1}
        )
        .select("category", "year", "month", "product_count", "price_index")
    )
