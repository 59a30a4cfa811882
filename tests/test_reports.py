"""Tests for report boundary cases with hand-computed results, and for query plan scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    data_dir,
    day,
    in_order,
    make_star,
    rows_of,
    collect_sorted_values,
)
from tillstar.analytics.market import classify_products_abc, revenue_bridge
from tillstar.analytics.periods import rolling_sales
from tillstar.analytics.reports import sales_by_outlet, top_products
from tillstar.plans import JOBS
from tillstar.quality.facts import price_outliers, reporting_gaps


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark):
    facts = [
        (key, key, None, None, 1, price)
        for key, price in enumerate([15, 80, 2.5, 2.5, 0, -9])
    ]
    classes = rows_of(
        classify_products_abc(make_star(spark, facts=facts).facts),
        "position",
        "product_id",
        "abc_class",
    )
    assert classes == [(1, 1, "A"), (2, 0, "B"), (3, 2, "C"), (4, 3, "C")]


def test_price_outlier_threshold_is_inclusive(spark):
    prices = ["1", "1.0001", "10", "20", "99.9999", "100"]
    facts_df = make_star(
        spark,
        facts=[(key, 1, None, None, 1, price) for key, price in enumerate(prices)],
    ).facts
    assert rows_of(price_outliers(facts_df)) == [
        (0, 1, 1, 10, "low"),
        (5, 1, 100, 10, "high"),
    ]
    assert collect_sorted_values(price_outliers(facts_df, factor=2.5), "sale_id") == [
        0,
        1,
        4,
        5,
    ]


def test_rolling_windows_and_reporting_gaps_count_days_without_sales(spark):
    dates = ["2022-01-01", "2022-01-07", "2022-01-08", "2022-02-05", "2022-03-06"]
    facts_df = make_star(
        spark, facts=[(key, 1, 1, date, 1, 10**key) for key, date in enumerate(dates)]
    ).facts
    rolling_totals = [
        row[1:]
        for row in rows_of(
            rolling_sales(facts_df), "sale_date", "sales_7d", "sales_28d"
        )
    ]
    assert rolling_totals == [
        (1, 1),
        (11, 11),
        (110, 111),
        (1000, 1000),
        (10000, 10000),
    ]
    assert rows_of(reporting_gaps(facts_df)) == [
        (1, day("2022-02-06"), day("2022-03-05"), 28)
    ]


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark):
    sales = [
        (1, 2021, 10, 5),
        (1, 2022, 12, 6),
        (2, 2021, 1, 7),
        (3, 2022, 2, 4),
        (3, 2024, 1, 1),
    ]
    facts = [
        (0, product, None, f"{year}-06-01", units, price)
        for product, year, units, price in sales
    ]
    star = make_star(
        spark, products=[(key, "", None, None) for key in (1, 2, 3)], facts=facts
    )
    assert rows_of(revenue_bridge(star)) == [
        (None, 2022, 57, 10.0, 12.0, 8, -7, 0, 80),
        (None, 2023, 80, 0.0, 0.0, 0, -80, 0, 0),
        (None, 2024, 0, 0.0, 0.0, 1, 0, 0, 1),
    ]


def test_revenue_bridge_includes_launched_and_lost_categories_and_returns(spark):
    sales = [
        (1, 2021, 5, 10),
        (1, 2022, 5, 10),
        (1, 2022, -2, 10),
        (2, 2022, 1, 9),
        (3, 2021, 1, 4),
    ]
    facts = [
        (0, product, None, f"{year}-06-01", units, price)
        for product, year, units, price in sales
    ]
    products = [
        (key, "", None, name)
        for key, name in enumerate(["Kept", "Launched", "Lost"], 1)
    ]
    assert rows_of(
        revenue_bridge(make_star(spark, products=products, facts=facts))
    ) == [
        ("Kept", 2022, 50, 0.0, 0.0, 0, 0, -20, 30),
        ("Launched", 2022, 0, 0.0, 0.0, 9, 0, 0, 9),
        ("Lost", 2022, 4, 0.0, 0.0, 0, -4, 0, 0),
    ]


def test_sales_by_outlet_ranks_all_known_retailers_and_excludes_unknown(spark):
    facts = [
        (0, None, retailer, None, quantity, 10)
        for retailer, quantity in [(1, -1), (3, 2), (None, 9), (8, 9)]
    ]
    star = make_star(
        spark, retailers=[(key, "", None, None) for key in (1, 2, 3)], facts=facts
    )
    assert in_order(sales_by_outlet(star)) == [(3, 20), (2, 0), (1, -10)]


def test_revenue_bridge_components_sum_to_total(spark):
    bridges = in_order(JOBS["revenue_bridge"](spark, data_dir("sf0.01")))
    assert bridges and all(
        sum(components) == pytest.approx(total) for _, _, *components, total in bridges
    )


def test_sales_by_product_prunes_columns_and_aggregates_before_join(spark, capsys):
    plan = get_query_plan(JOBS["sales_by_product"](spark, data_dir("sf0.001")), capsys)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<product_id:bigint,quantity:int,price:decimal(18,4)>",
        "struct<product_id:bigint,name:string>",
    ]
    assert plan.index("partial_sum") < plan.index("Join type")


def test_top_products_applies_rank_limit_before_shuffle(spark, capsys):
    plan = get_query_plan(JOBS["top_products"](spark, data_dir("sf0.001")), capsys)
    assert re.search(r"rank\(total_sales#\d+\), 1, Partial", plan)


def test_top_products_uses_aqe_skew_join_for_skewed_retailer(
    spark, as_if_large, configure, capsys
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    ids_df = spark.range(30_000, numPartitions=8)
    star = make_star(spark)._replace(
        products=ids_df.selectExpr(
            "id AS product_id", "string(id) AS name", "'Toys' AS category"
        ),
        retailers=ids_df.selectExpr("id AS retailer_id", "string(id) AS name"),
        facts=ids_df.selectExpr(
            "id product_id",
            "if(id % 3 = 0, 0, id) retailer_id",
            "1 quantity",
            "id price",
        ),
    )
    report_df = top_products(star)
    assert len(report_df.collect()) == 20_001
    assert "skew=true" in get_query_plan(report_df, capsys)


def test_validation_parses_once_and_shuffles_once(spark, capsys, monkeypatch):
    written_dfs, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or write(self, path),
    )
    result_df = JOBS["validate_sales"](spark, data_dir("sf0.001"))
    plan = "".join(get_query_plan(df, capsys) for df in [*written_dfs, result_df])
    assert plan.count("regexp_replace(") == plan.count("hashpartitioning(") == 1
    assert "Python" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_products",
        "rank_products",
        "product_abc_classes",
        "weekly_category_sales",
        "sales_cube",
    ],
)
def test_large_tables_are_never_broadcast_or_cross_joined(
    spark, as_if_large, awkward_dir, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, awkward_dir), capsys)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    allowed_broadcast_pattern = (
        r"_slice|\[sale_date#\d+\]"  # Small tables with one row per slice or day
    )
    for columns in re.findall(r"BroadcastExchange\nInput (.*)", plan):
        assert re.search(allowed_broadcast_pattern, columns)
