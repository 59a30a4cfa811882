"""Tests for models and product matching using brute-force references, injected effects and held-out data."""

import datetime
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import DATES
from tests.support import (
    data_dir,
    day,
    in_order,
    make_feed,
    make_star,
    query,
    rows_of,
    collect_sorted_values,
)
from tillstar.functions.text import plain_words
from tillstar.matching.products import match_products, with_catalogue_spelling
from tillstar.models.anomalies import detect_daily_anomalies
from tillstar.models.assortment import recommend_products
from tillstar.models.categories import predict_categories
from tillstar.models.demand import backtest_demand, forecast_demand
from tillstar.models.prices import category_price_index
from tillstar.models.segments import retailer_segments
from tillstar.models.unreported import estimate_total_market
from tillstar.operators.cleaning import filter_valid_rows
from tillstar.plans import JOBS
from tillstar.scratch import materialize
from tillstar.sources.tables import read_star


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_dir):
    if request.param == "shared":
        return data_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return awkward_dir


def test_price_index_matches_full_least_squares_fit(spark, configure, folder):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    sql = """
        SELECT category, product_id, year(sale_date) * 100 + month(sale_date) AS period, avg(ln(price)) AS y
        FROM sales_fact JOIN product_dim USING (product_id)
        WHERE price > 0 AND sale_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
    expected = {}
    for category, observations in query(sql, folder).to_pandas().groupby("category"):
        month_dummies = pd.get_dummies(observations["period"])
        design = np.column_stack(
            [month_dummies.iloc[:, 1:], pd.get_dummies(observations["product_id"])]
        ).astype(float)
        effects = [0, *np.linalg.lstsq(design, observations["y"], rcond=None)[0]]
        identifiable = [
            True,
            *np.isclose(np.diag(np.linalg.pinv(design, 1e-9) @ design), 1),
        ]
        for period, effect, is_identifiable in zip(
            month_dummies, effects, identifiable
        ):
            index = pytest.approx(100 * math.exp(effect)) if is_identifiable else None
            expected[(category, *divmod(period, 100))] = (
                month_dummies[period].sum(),
                index,
            )
    assert {
        row[:3]: row[3:]
        for row in in_order(JOBS["category_price_index"](spark, folder))
    } == expected


def test_price_index_ignores_product_mix_and_requires_overlapping_products(spark):
    sales = [(1, 1, 10), (1, 2, 11), (2, 2, 500), (2, 3, 1000), (3, 4, 7), (3, 5, 8)]
    facts = [
        (0, product, None, f"2022-0{month}-01", 1, price)
        for product, month, price in sales
    ]
    star = make_star(
        spark, products=[(key, "", None, "Kitchen") for key in (1, 2, 3)], facts=facts
    )
    indexes = [
        index
        for _, index in rows_of(category_price_index(star), "month", "price_index")
    ]
    assert indexes == pytest.approx([100, 110, 220, None, None])


def test_category_prediction_is_accurate_on_held_out_products(spark):
    predicted = JOBS["predict_missing_category"](spark, data_dir("sf0.01")).toPandas()
    expected = query(
        "FROM product_dim WHERE category IS NULL OR product_id % 5 = 0",
        data_dir("sf0.01"),
    ).to_pandas()
    merged = predicted.merge(expected, validate="1:1")
    assert (
        len(merged) == len(expected) == len(predicted)
        and merged["predicted_category"].notna().all()
    )
    assert (merged["held_out"] == merged["category"].notna()).all()
    assert (
        merged[merged["held_out"]].eval("category == predicted_category").mean() >= 0.9
    )


def test_category_prediction_falls_back_to_most_frequent_category(spark):
    train_rows = [
        (1, "Red Hose", None, "Garden"),
        (2, "Red Pan", None, "Kitchen"),
        (3, "Pot", None, "Kitchen"),
    ]
    train_df = make_star(spark, products=train_rows).products
    test_df = make_star(
        spark, products=[(4, "red HOSE", None, None), (5, "", None, None)]
    ).products.drop("category")
    assert collect_sorted_values(
        predict_categories(train_df, test_df), "predicted_category"
    ) == ["Garden", "Kitchen"]
    assert collect_sorted_values(
        predict_categories(train_df.limit(0), test_df), "predicted_category"
    ) == [None, None]


def test_forecast_outperforms_prior_year_average(spark):
    forecasts = JOBS["forecast_category_demand"](spark, data_dir("sf0.1")).toPandas()
    sql = """
        SELECT category, date_trunc('week', sale_date)::DATE AS week_start, sum(quantity)::BIGINT AS units
        FROM sales_fact JOIN product_dim USING (product_id) WHERE quantity > 0 GROUP BY ALL"""
    weekly = query(sql, data_dir("sf0.1")).to_pandas().dropna()
    origin = forecasts["week_start"].min()
    history = weekly[weekly["week_start"] < origin]
    assert len(forecasts) == 8 * history["category"].nunique()
    assert (
        forecasts.merge(weekly, how="left")["units"].fillna(0)
        == forecasts["actual_units"]
    ).all()
    last_year = (
        history[history["week_start"] >= origin - datetime.timedelta(weeks=52)]
        .groupby("category")["units"]
        .sum()
    )
    baseline = forecasts["category"].map(last_year).fillna(0) / 52
    errors = [
        (pred - forecasts["actual_units"]).abs().sum()
        for pred in (forecasts["forecast_units"], baseline)
    ]
    assert errors[0] <= 0.6 * errors[1]


@pytest.mark.parametrize(
    ("last_sale", "first_week"),
    [("2022-12-25", "2022-10-31"), ("2022-12-24", "2022-10-24")],
)
def test_backtest_covers_complete_weeks_without_data_leakage(
    spark, last_sale, first_week
):
    steady_sales = [
        (0, 1, None, day("2021-01-04") + datetime.timedelta(weeks=week), 10, 1)
        for week in range(95)
    ]
    outliers = [
        (0, 1, None, "1000-01-01", 9999, 1),
        (0, 1, None, last_sale, 10**9, 1),
        (0, 2, None, last_sale, 1, 1),
    ]
    star = make_star(
        spark,
        products=[(1, "", None, "Steady"), (2, "", None, "New")],
        facts=steady_sales + outliers,
    )
    categories, weeks, _, units = zip(*rows_of(backtest_demand(star)))
    assert categories == ("Steady",) * 8 and weeks[0] == day(first_week)
    assert units == pytest.approx([10] * 8)


def test_forecast_uses_history_before_long_gap(spark):
    def forecast_total_units(early_units):
        mondays = [
            day("2018-01-01") + datetime.timedelta(weeks=week) for week in range(200)
        ]
        facts = [(0, 1, None, monday, early_units, 1) for monday in mondays[:60]]
        facts += [(0, 1, None, monday, 100, 1) for monday in mondays[160:]]
        star = make_star(spark, products=[(1, "", None, "Toys")], facts=facts)
        return sum(collect_sorted_values(forecast_demand(star), "forecast_units"))

    assert forecast_total_units(50) > forecast_total_units(100) == pytest.approx(800)


@pytest.mark.parametrize("misdated", ["2032-05-05", "2023-01-20", "1023-01-20"])
def test_forecast_is_robust_to_single_misdated_sale(spark, misdated):
    star = read_star(spark, data_dir("sf0.01"))
    misdated_df = make_star(spark, facts=[(0, 1, None, misdated, 1, 1)]).facts
    baseline, perturbed = (
        forecast_demand(s).toPandas()
        for s in (star, star._replace(facts=star.facts.union(misdated_df)))
    )
    assert set(perturbed["week_start"]) == set(baseline["week_start"])
    assert perturbed["forecast_units"].sum() == pytest.approx(
        baseline["forecast_units"].sum(), rel=0.01
    )


def test_forecast_extrapolates_seasonality(spark):
    def get_seasonal_units(week):
        return int(1000 * math.exp(math.sin(2 * math.pi * week * 7 / 365.25)))

    sundays = [
        day("2020-01-05") + datetime.timedelta(weeks=week) for week in range(130)
    ]
    facts = [
        (week, 1, None, sunday, get_seasonal_units(week), 1)
        for week, sunday in enumerate(sundays)
    ]
    _, weeks, forecasts = zip(
        *rows_of(
            forecast_demand(
                make_star(spark, products=[(1, "", None, "Toys")], facts=facts)
            )
        )
    )
    assert weeks[0] == sundays[-1] + datetime.timedelta(days=1)
    assert forecasts == pytest.approx(
        [get_seasonal_units(week) for week in range(130, 138)], rel=0.02
    )


def test_retailers_are_assigned_to_nearest_segment_centroid(spark, folder):
    retailers = (
        JOBS["retailer_segments"](spark, folder)
        .toPandas()
        .set_index("retailer_id")
        .sort_index()
    )
    sql = """
        SELECT retailer_id, category, sum(quantity)::BIGINT AS units
        FROM sales_fact JOIN product_dim USING (product_id) WHERE quantity > 0 GROUP BY ALL"""
    units = (
        query(sql, folder)
        .to_pandas()
        .dropna()
        .pivot(index="retailer_id", columns="category")
        .fillna(0)
    )
    profiles = units.div(units.sum(axis=1), axis=0).to_numpy()
    segments, assignments = np.unique(retailers["segment"], return_inverse=True)
    distances = np.array(
        [
            ((profiles - profiles[retailers["segment"] == s].mean(0)) ** 2).sum(1)
            for s in segments
        ]
    )
    assert set(segments) <= set(range(6)) and list(retailers["total_quantity"]) == list(
        units.sum(axis=1)
    )
    assert list(retailers["distance"]) == pytest.approx(
        distances[assignments, range(len(assignments))]
    )
    assert (distances.argmin(0) == assignments).mean() >= 0.95
    assert (
        retailers["distance"].sum() <= 0.5 * ((profiles - profiles.mean(0)) ** 2).sum()
    )


def test_identical_profiles_share_segment(spark):
    star = make_star(
        spark,
        products=[(1, "", None, "Kitchen")],
        facts=[(n, 1, n, None, n, 1) for n in (1, 2, 3)],
    )
    assert set(rows_of(retailer_segments(star), "segment", "distance")) == {(0, 0.0)}


@pytest.mark.parametrize(
    ("categories", "profiles"), [(200, 1), (200, 3), (200, 5), (1024, 2)]
)
def test_segmentation_separates_high_dimensional_profiles(spark, categories, profiles):
    # Each profile sells a contiguous range of categories. With 1024, the two patterns are identical but offset by 512.
    products = [(key, "", None, f"category {key:04}") for key in range(categories)]
    pairs = [(key, retailer) for retailer in range(41) for key in range(categories)]
    facts = [
        (0, key, retailer, None, 1, 1)
        for key, retailer in pairs
        if key * profiles // categories == retailer % profiles
    ]
    actual = rows_of(
        retailer_segments(make_star(spark, products=products, facts=facts))
    )
    assert (
        len(actual) == 41 and len({segment for _, _, segment, _ in actual}) == profiles
    )
    assert [distance for *_, distance in actual] == pytest.approx([0] * 41)


def test_recommendations_are_new_complete_and_outperform_popularity_baseline(
    spark, folder, awkward_dir
):
    sql = """
        SELECT retailer_id, list(product_id) FILTER (sale_date < '2022-07-01') AS before,
               coalesce(list(product_id) FILTER (sale_date >= '2022-07-01'), [])
        FROM sales_fact WHERE quantity > 0 AND retailer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL HAVING before IS NOT NULL"""
    splits = {
        retailer: (set(train), set(holdout))
        for retailer, train, holdout in in_order(query(sql, folder))
    }
    retailer_counts = pd.Series(
        [product for train, _ in splits.values() for product in train]
    ).value_counts()
    popular_products = sorted(
        retailer_counts.index, key=lambda product: (-retailer_counts[product], product)
    )
    recommendations = rows_of(JOBS["recommend_assortment"](spark, folder))
    baseline_hits = 0
    for retailer, (train, holdout) in splits.items():
        candidates = [product for product in popular_products if product not in train]
        actual = {
            product: (position, sold)
            for key, position, product, sold in recommendations
            if key == retailer
        }
        assert [position for position, _ in actual.values()] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert all(
            product in candidates and sold == (product in holdout)
            for product, (_, sold) in actual.items()
        )
        baseline_hits += len(holdout.intersection(candidates[:10]))
    if folder != awkward_dir:
        assert sum(sold for *_, sold in recommendations) >= 2 * baseline_hits


def test_matches_feed_products_to_catalogue(spark):
    catalogue = [
        (1, "Crème Syrup K120", "Acme", "Food"),
        (2, "Crème Syrup K120", "Acme", "Food"),
        (3, "Compact Steamer", "Acme", None),
        (4, "Compact Steamer", "Bolt", None),
        (5, "Garden Hose", None, None),
        (6, "Garden Hose Reel", None, None),
        (7, "Pan", "Acme", None),
        (8, "Kettle", "Acme", None),
    ]
    expected = {
        ("1", "Crème Syrup K120", "Acme"): (1, "exact"),
        ("1", "", "Acme"): (1, "same_source_id"),
        ("2", " CREME  syrup k-120", "acme "): (1, "spelling"),
        ("3", "Crème Syrup K120 Mk4", None): (1, "extended_name"),
        ("4", "Crème Sirup K120", "Acme"): (1, "typo"),
        ("5", "Crème Syrup K121", "Acme"): (None, "new"),
        ("6", "Crème Syrup K120", "Bolt"): (None, "new"),
        ("7", "compact steamer", "Bolt"): (4, "spelling"),
        ("8", "Compact Steamer", None): (None, "new"),
        ("9", "Garden Hose Reel", "Bolt"): (6, "spelling"),
        ("9", "Garden Hose Reel\nsecond choice", "Bolt"): (6, "same_source_id"),
        ("10", "Pen", "Acme"): (None, "new"),
        ("11", "Ketle", "Acme"): (8, "typo"),
        ("12", "Kettle Mk II", "Acme"): (8, "extended_name"),
        ("13", "Kettle Lid", "Acme"): (None, "new"),
    }
    fields = ("product_id", "product_name", "brand")
    feed_df = make_feed(
        spark, *(dict(zip(fields, product), category="Food") for product in expected)
    )
    matches_df = match_products(
        filter_valid_rows(feed_df), make_star(spark, products=catalogue).products
    )
    assert {
        row[:3]: row[3:]
        for row in rows_of(matches_df, *fields, "product_key", "match_type")
    } == expected


def test_corrupted_names_match_original_catalogue_products(spark):
    products_df = read_star(spark, data_dir("sf0.01")).products
    # Each name is deliberately corrupted in one of three ways.
    corrupted = "elt(int(product_id % 3) + 1, upper(name) || ' ', name || ' Mk9', overlay(name PLACING 'q' FROM 6))"
    feed_df = products_df.where("length(name) > 12").selectExpr(
        "product_id AS row_no",
        "string(product_id)",
        f"{corrupted} AS product_name",
        "brand",
        "category",
        "name",
    )
    matches = (
        match_products(feed_df, products_df)
        .join(feed_df.select("product_id", "name"), "product_id")
        .toPandas()
    )
    assert (
        matches["matched_name"].str.lower().str.split()
        == matches["name"].str.lower().str.split()
    ).mean() >= 0.95


def test_longer_names_are_new_products_and_source_attributes_are_preserved(spark):
    catalogue = [(1, "Garden Hose", None, "Garden"), (2, "Coffee Machine", None, None)]
    products_df = make_star(spark, products=catalogue).products
    source_rows = [
        ("1", "Garden Hose Reel", None, "Tools"),
        ("2", "Coffee Machine Descaler 500", "Bolt", "Cleaning"),
        ("3", "Coffee Machine", "Bolt", "Kitchen"),
    ]
    fields = ("product_id", "product_name", "brand", "category")
    sales_df = filter_valid_rows(
        make_feed(spark, *(dict(zip(fields, product)) for product in source_rows))
    )
    assert collect_sorted_values(
        match_products(sales_df, products_df), "match_type"
    ) == ["new", "new", "spelling"]
    standardized_df = with_catalogue_spelling(sales_df, products_df)
    assert rows_of(standardized_df, *fields) == [
        *source_rows[:2],
        ("3", *catalogue[1][1:]),
    ]
    assert (
        rows_of(standardized_df, "product_id", *(f"sent_{name}" for name in fields[1:]))
        == source_rows
    )


def test_held_out_products_without_catalogue_duplicates_are_marked_new(spark):
    products_df = read_star(spark, data_dir("sf0.01")).products.withColumn(
        "plain", F.array_join(plain_words("name"), "")
    )
    catalogue_df = products_df.where("product_id % 5 != 0")
    feed_df = products_df.join(catalogue_df, "plain", "left_anti").selectExpr(
        "product_id AS row_no",
        "string(product_id)",
        "name AS product_name",
        "brand",
        "category",
    )
    match_types = collect_sorted_values(
        match_products(feed_df, catalogue_df.drop("plain")), "match_type"
    )
    assert len(match_types) > 50 and match_types.count("new") >= 0.95 * len(match_types)


def make_seasonal_market(spark, should_exclude=lambda retailer, date: False, extra=()):
    """Build a star schema with two years of sales that peak on Saturdays and in summer.

    The market has one large, eight medium and two very small retailers.
    """
    rng = np.random.default_rng(2)
    facts = []
    for date in (
        day("2021-01-01") + datetime.timedelta(days=offset) for offset in range(730)
    ):
        demand = (2 if date.weekday() == 5 else 1) * (
            1.5 - math.cos(2 * math.pi * date.timetuple().tm_yday / 365)
        )
        for retailer, size in enumerate([20] + [1] * 8 + [0.02] * 2):
            sales = [
                (1, retailer, date, units, 10)
                for units in rng.integers(1, 4, rng.poisson(size * demand)).tolist()
            ]
            facts += [] if should_exclude(retailer, date) else sales
    retailers = [(retailer, "", "Store", None) for retailer in range(11)]
    facts_with_ids = [(sale_id, *sale) for sale_id, sale in enumerate([*facts, *extra])]
    return make_star(
        spark,
        products=[(1, "", None, "Garden")],
        retailers=retailers,
        facts=facts_with_ids,
    )


def test_flags_injected_anomalies_but_not_seasonal_peaks(spark):
    extra = [(1, 3, "2021-02-02", 2, 10)] * 15 + [
        (1, 4, "2022-03-01", 2, 1000),
        (1, 0, "1000-01-01", 2, 10),
    ]
    star = make_seasonal_market(
        spark, lambda retailer, date: (retailer, date) == (0, day("2022-07-09")), extra
    )
    single_day_df = detect_daily_anomalies(star).where("days = 1")
    anomalies = set(
        rows_of(
            single_day_df, "scope", "retailer_id", "sale_date", "measure", "direction"
        )
    )
    injected = {
        ("outlet", 0, day("2022-07-09"), "sale_count", "low"),
        ("category", None, day("2022-07-09"), "sale_count", "low"),
        ("outlet", 3, day("2021-02-02"), "sale_count", "high"),
        ("outlet", 4, day("2022-03-01"), "ticket", "high"),
    }
    assert injected <= anomalies
    assert len({anomaly[2] for anomaly in anomalies}) <= 5


def make_steady_market(spark, num_retailers, gap_starts=(), extra=()):
    """Build a star schema in which each retailer has daily revenue of 50 throughout 2022.

    If given, `gap_starts[i]` is the day offset at which a 60-day reporting gap begins for retailer `i`.
    """
    facts = [
        (0, 1, retailer, day("2022-01-01") + datetime.timedelta(days=offset), 1, 50)
        for retailer in range(num_retailers)
        for offset in range(365)
        if not (retailer < len(gap_starts) and 0 <= offset - gap_starts[retailer] < 60)
    ]
    return make_star(spark, products=[(1, "", None, "Garden")], facts=[*facts, *extra])


def test_refund_day_and_reporting_gap_are_flagged_low(spark):
    star = make_steady_market(
        spark,
        2,
        [100],
        [(0, 1, 1, "2022-02-01", -1000, 50), (0, 1, 1, "2022-03-01", 1000, 50)],
    )
    anomalies_df = detect_daily_anomalies(star).where("scope = 'outlet'")
    assert rows_of(
        anomalies_df, "retailer_id", "sale_date", "days", "measure", "direction"
    ) == [
        (0, day("2022-04-11"), 60, "silence", "low"),
        (1, day("2022-02-01"), 1, "ticket", "low"),
        (1, day("2022-03-01"), 1, "ticket", "high"),
    ]


def test_anomaly_detection_learns_weekday_pattern_of_low_volume_retailer(spark):
    # The retailer normally has three sales, on Saturdays only. One Saturday and one Tuesday have six each.
    saturdays = [
        day("2022-01-01") + datetime.timedelta(weeks=week) for week in range(52)
    ]
    dates = [*saturdays, saturdays[20], "2022-06-07", "2022-06-07"] * 3
    anomalies_df = detect_daily_anomalies(
        make_steady_market(spark, 9, extra=[(0, 1, 99, date, 1, 50) for date in dates])
    )
    assert collect_sorted_values(
        anomalies_df.where("retailer_id = 99"), "sale_date"
    ) == [day("2022-06-07")]


@pytest.mark.parametrize(
    ("outlets", "silences"), [(2, [60]), (2, [60, 200]), (1, [60])]
)
def test_reporting_gaps_are_imputed_with_few_retailers(spark, outlets, silences):
    market_df = estimate_total_market(
        make_steady_market(spark, outlets, silences, [(0, 1, 0, "1000-01-01", 1, 50)])
    )
    assert sum(collect_sorted_values(market_df, "unreported_sales")) == pytest.approx(
        3000 * len(silences), rel=0.01
    )


def test_market_estimate_recovers_removed_revenue(spark):
    def is_unreported(retailer, date):
        return retailer in (0, 1) and day("2022-05-20") <= date <= day("2022-07-10")

    def estimate_monthly(star):
        return (
            estimate_total_market(star)
            .toPandas()
            .set_index(["year", "month"])
            .sort_index()
        )

    outliers = [(1, 1, "2021-01-05", 3, 100_000)]
    complete = estimate_monthly(make_seasonal_market(spark))
    with_gaps = estimate_monthly(make_seasonal_market(spark, is_unreported, outliers))
    assert complete["unreported_sales"].sum() == 0
    assert with_gaps["silent_outlets"][lambda count: count > 0].to_dict() == {
        (2022, month): 2 for month in (5, 6, 7)
    }
    expected = complete["reported_sales"][2022].astype(float)
    assert list(with_gaps["completed_sales"][2022]) == pytest.approx(
        list(expected), rel=0.1
    )


def test_market_estimate_preserves_reported_revenue(spark, folder):
    totals = JOBS["estimate_unreported_sales"](spark, folder).toPandas()
    sql = "SELECT sum(price::DOUBLE * quantity) FROM sales_fact WHERE sale_date IS NOT NULL"
    ((revenue,),) = in_order(query(sql, folder))
    assert totals["reported_sales"].sum() == pytest.approx(revenue)
    assert not totals.duplicated(["year", "month", "channel", "category"]).any()
    assert np.allclose(
        totals["completed_sales"], totals["reported_sales"] + totals["unreported_sales"]
    )


def test_anomalies_are_rare_and_report_actual_sale_counts(spark, folder, awkward_dir):
    sql = """
        SELECT retailer_id, NULL, sale_date, count(*) FROM sales_fact WHERE retailer_id IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT NULL, category, sale_date, count(*) FROM sales_fact JOIN product_dim USING (product_id) GROUP BY ALL"""
    counts = {row[:3]: row[3] for row in in_order(query(sql, folder))}
    result = JOBS["unusual_sales_days"](spark, folder).toArrow()
    anomalies = rows_of(
        result, "retailer_id", "category", "sale_date", "sale_count", "score"
    )
    assert all(
        counts.get(tuple(key), 0) == count and math.isfinite(score)
        for *key, count, score in anomalies
    )
    if folder == awkward_dir:
        # In this dataset, 80% of sales fall on a few dates, so those dates are the expected anomalies.
        assert {date.isoformat() for _, _, date, count, _ in anomalies if count} == set(
            DATES
        )
    else:
        assert 0 < len(anomalies) < 0.01 * len(counts)


def test_product_standardization_does_not_drop_or_duplicate_sales(spark, folder):
    unchanged_columns = (
        "row_no",
        "sale_id",
        "product_id",
        "retailer_name",
        "quantity",
        "price",
    )
    standardized_df, valid_df = (
        JOBS[name](spark, folder)
        for name in ("respell_feed_products", "validate_sales")
    )
    assert rows_of(standardized_df, *unchanged_columns) == rows_of(
        valid_df, *unchanged_columns
    )


def test_recommendations_do_not_broadcast_candidate_ranks(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    facts_df = spark.range(20_000).selectExpr(
        "id % 8 AS retailer_id", "xxhash64(id) AS product_id"
    )
    recommendations_df = recommend_products(facts_df)
    assert len(recommendations_df.collect()) == 80
    recommendations_df.explain("formatted")
    broadcasts = re.findall(r"BroadcastExchange\nInput (.*)", capsys.readouterr().out)
    assert broadcasts and not [columns for columns in broadcasts if "place#" in columns]


def test_feed_is_standardized_and_deduplicated_in_one_shuffle(
    spark, as_if_large, shuffles
):
    catalogue_df = make_star(
        spark, products=[(1, "Kettle", "Acme", "Kitchen")]
    ).products
    source_rows = ("10", "KETTLE"), ("11", "Ketle"), ("12", "Lamp"), ("10", "KETTLE")
    feed_df = make_feed(
        spark,
        *(
            {"product_id": source_id, "product_name": name}
            for source_id, name in source_rows
        ),
    )
    extra_df = make_feed(
        spark, *({"sale_id": str(sale_id)} for sale_id in range(20)), first_row=10
    )
    sales_df = materialize(
        with_catalogue_spelling(
            filter_valid_rows(feed_df.union(extra_df)), catalogue_df, drop_repeats=True
        )
    )
    assert rows_of(sales_df, "row_no", "product_name", "sent_product_name") == [
        (1, "Kettle", "KETTLE"),
        (2, "Kettle", "Ketle"),
        (3, "Lamp", "Lamp"),
        *((row_no, "Kettle", "Kettle") for row_no in range(10, 30)),
    ]
    (sales_shuffle_columns,) = (columns for columns in shuffles if "price" in columns)
    assert "product_name" not in sales_shuffle_columns
