"""Unit tests for the cleaning, validation and transform stages."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import day, make_feed, rows_of, collect_sorted_values
from tillstar.operators import cleaning
from tillstar.operators.cleaning import FeedRules
from tillstar.operators.star import keyed_star, split_star
from tillstar.sources.tables import read_feed


def test_cleaning_casts_values_and_preserves_ids_and_case(spark):
    feed_df = make_feed(
        spark,
        {
            "product_id": "007",
            "product_name": "widgetA",
            "price": "19.99",
            "sale_date": "2023-01-01",
        },
        {
            "product_name": None,
            "location": "New York",
            "quantity": "2",
            "price": "250EUR",
        },
    )
    cleaned_df = cleaning.clean_sales(feed_df).kept
    assert rows_of(
        cleaned_df,
        "product_id",
        "product_name",
        "location",
        "quantity",
        "price",
        "sale_date",
    ) == [
        ("007", "widgetA", None, 1, Decimal("19.99"), day("2023-01-01")),
        ("10", "", "New York", 2, Decimal(250), day("2023-01-15")),
    ]


def test_cleaning_preserves_extra_columns_and_column_order(spark):
    feed_df = make_feed(spark, {}).withColumn("note", F.lit(""))
    cleaned_df = cleaning.clean_columns(feed_df)
    assert cleaned_df.columns == feed_df.columns
    assert collect_sorted_values(cleaned_df, "note") == [""]


def test_deduplication_compares_cleaned_values(spark):
    feed_df = make_feed(
        spark,
        {"price": "$15.00"},
        {"price": "15USD", "sale_date": "2023-01-15"},
        {"sale_id": "01"},
    )
    assert collect_sorted_values(cleaning.valid_sales(feed_df), "row_no") == [1, 3]


def test_id_fields_are_configurable(spark):
    feed_df = make_feed(spark, {"sale_id": "A-1"}, {"product_id": ""})
    assert cleaning.filter_valid_ids(feed_df).isEmpty()
    assert collect_sorted_values(cleaning.filter_valid_ids(feed_df, []), "row_no") == [
        1,
        2,
    ]
    result = cleaning.clean_sales(feed_df, FeedRules(id_fields=["product_id"]))
    assert collect_sorted_values(result.kept, "row_no") == [1]
    assert rows_of(result.dropped, "row_no", "reason") == [(2, "bad_id")]


def test_negative_price_is_rejected_only_with_keep_sign(spark):
    feed_df = make_feed(spark, {"price": "-10.00"})
    assert collect_sorted_values(cleaning.valid_sales(feed_df), "price") == [10]
    rejected_df = cleaning.rejected_rows(feed_df, FeedRules(keep_sign=True))
    assert rows_of(rejected_df, "reason", "price") == [("bad_price", "-10.00")]


def test_validation_accepts_raw_rows_and_returns_them_unchanged(spark):
    feed_df = make_feed(
        spark,
        {"quantity": "5", "price": "20.00", "sale_date": "2023-01-01"},
        {"quantity": "0", "price": "-10.00", "sale_date": "not-a-date"},
        {"price": "-10.00"},
        {"sale_date": None},
    )
    result = cleaning.validate_sales(feed_df)
    assert rows_of(result.kept) == rows_of(feed_df)[:1]
    assert rows_of(result.dropped, "row_no", "reason") == [
        (2, "bad_quantity"),
        (3, "bad_price"),
        (4, "bad_date"),
    ]


def test_every_row_is_valid_rejected_or_duplicate(spark, awkward_dir):
    feed_df = read_feed(spark, awkward_dir)
    counts_by_row_no = dict(
        rows_of(
            cleaning.deduplicate_sales(
                cleaning.clean_columns(feed_df), F.count("*").alias("n")
            ),
            "row_no",
            "n",
        )
    )
    output_row_nos = collect_sorted_values(
        cleaning.valid_sales(feed_df), "row_no"
    ) + collect_sorted_values(cleaning.rejected_rows(feed_df), "row_no")
    assert sorted(output_row_nos) == sorted(counts_by_row_no)
    assert sum(counts_by_row_no.values()) == feed_df.count()


def test_transform_splits_raw_rows_into_star_schema(spark):
    second_sale = {
        "sale_id": "2",
        "product_id": "11",
        "retailer_id": "8",
        "quantity": "3",
        "sale_date": "2023-01-01",
    }
    star = split_star(make_feed(spark, {}, second_sale))
    assert [df.count() for df in star] == [2, 2, 2, 2]
    for table, df in star.dimensions():
        assert collect_sorted_values(star.facts, table.key) == collect_sorted_values(
            df, table.key
        )
    assert rows_of(star.facts, "quantity", "price") == [(1, 15), (3, 15)]
    assert rows_of(star.dates)[0] == (day("2023-01-01"), 1, 1, 2023, 1, "Sunday", 52)


def test_surrogate_keys_follow_first_occurrence_without_join_fanout(spark):
    feed_df = make_feed(
        spark,
        {"product_name": "Z"},
        {"brand": ""},
        {"product_id": "11", "brand": None},
        {"brand": ""},
    )
    star = keyed_star(cleaning.filter_valid_rows(feed_df.repartition(3)))
    assert rows_of(star.products, "product_id", "name") == [
        (1, "Z"),
        (2, "Kettle"),
        (3, "Kettle"),
    ]
    assert rows_of(star.facts, "sale_id", "product_id", "retailer_id") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (4, 2, 1),
    ]
