"""Tests for rolling back a feed batch and merging duplicate dimension rows."""

import pytest

from tests.support import day, make_feed, rows_of, collect_sorted_values
from tillstar.warehouse.loads import append_feed, full_refresh
from tillstar.warehouse.repairs import (
    load_with_arrivals,
    merge_duplicate_dimensions,
    roll_back_delivery,
)

MARCH = "2024-03-01", "2024-04-01"
APRIL = "2024-04-01", "2024-05-01"


@pytest.fixture
def feed(spark):
    march_only_dimensions = {
        "product_name": "Lamp",
        "retailer_name": "South",
        "sale_date": "2024-03-02",
    }
    return make_feed(
        spark,
        {"sale_id": "1", "received_at": "2024-02-29T23:59:59.999999"},
        {"sale_id": "1", "received_at": "2024-03-05", "price": "$15.00"},
        {"sale_id": "1", "received_at": "2024-03-01", "quantity": "2"},
        {"sale_id": "2", "received_at": "2024-03-31T23:59"},
        {"sale_id": "2", "received_at": "2024-04-01"},
        {"sale_id": "3", "received_at": "2024-03-03", **march_only_dimensions},
        {"sale_id": "3", "received_at": "2024-03-04", **march_only_dimensions},
    )


def test_rollback_deletes_sales_with_no_remaining_arrivals_and_orphaned_dimensions(
    store, feed
):
    assert collect_sorted_values(
        load_with_arrivals(store, feed).star().facts, "sale_id"
    ) == [1, 2, 3, 4]
    release = roll_back_delivery(store, *MARCH)
    star = release.star()
    assert collect_sorted_values(star.facts, "sale_id") == [1, 3]
    assert (
        collect_sorted_values(star.products, "name"),
        collect_sorted_values(star.retailers, "name"),
    ) == (["Kettle"], ["North"])
    assert collect_sorted_values(star.dates, "sale_date") == [day("2023-01-15")]
    assert roll_back_delivery(store, *MARCH).version == release.version
    assert collect_sorted_values(
        roll_back_delivery(store, *APRIL).star().facts, "sale_id"
    ) == [1]


def test_rolled_back_keys_are_not_reused_and_appended_sales_are_preserved(
    spark, store, feed, as_if_large
):
    load_with_arrivals(store, feed)
    roll_back_delivery(store, *MARCH)
    append_feed(
        store, make_feed(spark, {"product_name": "Whisk", "received_at": "2024-04-02"})
    )
    assert rows_of(
        roll_back_delivery(store, *APRIL).star().facts, "sale_id", "product_id"
    ) == [(1, 1), (5, 3)]
