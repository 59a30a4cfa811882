"""Tests comparing sketch and sample estimates with exact results."""

import bisect
import math

import pytest

from tests.support import data_dir, in_order, query, rows_of
from tillstar.analytics.estimates import stratified_sample
from tillstar.plans import JOBS
from tillstar.quality.feed import find_hot_keys
from tillstar.sources.tables import read_star


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "shared" else awkward_dir


def collect_by_key(table, num_key_columns):
    rows = in_order(table)
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT channel, year(sale_date) AS y, month(sale_date) AS m, count(*), count(DISTINCT product_id),
               count(DISTINCT (product_id, retailer_id))
        FROM sales_fact JOIN retailer_dim USING (retailer_id)
        WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY channel, y, ROLLUP (m)"""
    exact = collect_by_key(query(sql, folder), 3)
    estimated = collect_by_key(JOBS["approx_distinct_products"](spark, folder), 3)
    assert estimated.keys() == exact.keys()
    for key, (sales_count, *estimates) in estimated.items():
        assert sales_count == exact[key][0]
        assert estimates == pytest.approx(exact[key][1:], rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    sql = """
        SELECT category, year(sale_date), list(price::DOUBLE ORDER BY price)
        FROM sales_fact JOIN product_dim USING (product_id) WHERE sale_date IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(query(sql, folder), 2)
    estimated = collect_by_key(JOBS["approx_price_quantiles"](spark, folder), 3)
    assert len(estimated) == 6 * len(exact)
    for (category, year, percentile), (count, price) in estimated.items():
        (prices,) = exact[category, year]
        min_rank = bisect.bisect_left(prices, price) + 1
        max_rank = bisect.bisect_right(prices, price)
        tolerance = 0.002 * count + 1
        assert count == len(prices) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_feed_hot_keys_are_detected_within_error_bounds(spark, folder):
    sql = """
        SELECT name, value, count(*), (SELECT count(*) FROM sales_feed)
        FROM (UNPIVOT sales_feed ON sale_id, product_id, retailer_id, retailer_name) GROUP BY ALL"""
    exact = collect_by_key(query(sql, folder), 2)
    estimated = collect_by_key(JOBS["approx_heavy_keys"](spark, folder), 2)
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate,) in estimated.items():
        count, total = exact[key]
        assert count >= 0.005 * total and abs(estimate - count) <= 0.005 * total


def test_hot_key_is_detected_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id < 3000 THEN 'heavy' WHEN id < 4499 THEN 'light' WHEN id > 9000 THEN string(id) END AS k"
    ((_, value, estimate),) = find_hot_keys(
        spark.range(300_000).selectExpr(key_expr), ["k"]
    ).collect()
    assert value == "heavy" and abs(estimate - 3000) <= 300


def test_sample_contains_five_percent_of_each_stratum(spark, folder):
    sql = """
        SELECT channel, year(sale_date), month(sale_date), count(*), sum(quantity)::DOUBLE, var_samp(quantity)
        FROM sales_fact JOIN retailer_dim USING (retailer_id) WHERE sale_date IS NOT NULL GROUP BY ALL"""
    strata = collect_by_key(query(sql, folder), 3)
    sample = collect_by_key(JOBS["stratified_sales_sample"](spark, folder), 1)
    error = variance = 0.0
    for stratum, (size, total_quantity, stratum_variance) in strata.items():
        sampled_rows = [row for row in sample.values() if row[:3] == stratum]
        assert len(sampled_rows) == math.ceil(size / 20) and {
            row[-1] for row in sampled_rows
        } == {size / len(sampled_rows)}
        error += (
            sum(quantity * weight for *_, quantity, _, weight in sampled_rows)
            - total_quantity
        )
        variance += (
            size
            * (size - len(sampled_rows))
            / len(sampled_rows)
            * (stratum_variance or 0)
        )
    assert abs(error) <= 5 * math.sqrt(variance)


def test_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    sample = rows_of(stratified_sample(star, seed=1))
    assert (
        rows_of(
            stratified_sample(star._replace(facts=star.facts.repartition(5)), seed=1)
        )
        == sample
    )
    assert rows_of(stratified_sample(star, seed=2)) != sample
