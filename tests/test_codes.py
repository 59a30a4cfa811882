"""Tests for encoding the string columns of sales rows before a shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_feed, rows_of
from tillstar.operators import codes
from tillstar.operators.joins import Lookup, group_and_look_up
from tillstar.scratch import materialize
from tillstar.warehouse.loads import full_refresh


def test_load_excludes_dimension_strings_from_sales_shuffles(
    spark, store, as_if_large, shuffles
):
    feed_df = make_feed(
        spark,
        {"brand": "A", "category": None},
        {"brand": None, "category": "A"},
        {},
        {"price": "$15"},
    )
    facts_df = full_refresh(store, feed_df, check=False).star().facts
    assert rows_of(facts_df, "sale_id", "product_id") == [(1, 1), (2, 2), (3, 3)]
    sales_shuffles = [columns for columns in shuffles if "price" in columns]
    assert sales_shuffles and not any(
        columns & {"product_name", "retailer_name"} for columns in sales_shuffles
    )


def test_hash_seed_with_collisions_is_skipped(spark, monkeypatch):
    original_hash = codes.hash_of
    monkeypatch.setattr(
        codes,
        "hash_of",
        lambda fields, seed: original_hash(fields, seed) % (2 if seed == 0 else 10**15),
    )
    dimension_df = spark.range(10)
    assert (
        dimension_df.select(codes.collision_free_hash(dimension_df, ["id"]))
        .distinct()
        .count()
        == 10
    )


@pytest.mark.parametrize(
    "key, item",
    [("id % 20", "id % 40"), ("0L", "id % 40"), ("0L", "greatest(id, 150)")],
)
def test_aggregation_is_correct_with_skewed_keys_or_groups(
    spark, as_if_large, key, item
):
    df = spark.range(200).selectExpr(f"{key} AS key", f"{item} AS item")
    lookup_df = spark.range(20).selectExpr("id AS key", "id + 1 AS label")
    actual_df = materialize(
        group_and_look_up(
            df,
            ["key", "item"],
            [F.count("*").alias("count")],
            Lookup(lookup_df, ["key"]),
        )
    )
    assert rows_of(actual_df) == rows_of(
        df.groupBy("key", "item").count().join(lookup_df, "key")
    )
