"""Tests for merging feed batches into stored tables."""

from tests.support import day, make_feed, rows_of, collect_sorted_values
from tillstar.operators.cleaning import filter_valid_rows, valid_sales
from tillstar.sources.store import Store
from tillstar.sources.tables import read_feed
from tillstar.warehouse import merges, replay
from tillstar.warehouse.loads import REJECTED_ROWS


def get_written_months(before, after, table):
    return sorted(
        folder[-7:] for folder in set(after.folders(table)) - set(before.folders(table))
    )


def test_reload_rewrites_only_partitions_with_new_rows(spark, store):
    january, february, march = ({"sale_date": f"1-{month}-23"} for month in (1, 2, 3))
    first = merges.reload_months(
        store, valid_sales(make_feed(spark, january, february))
    )
    batch_df = valid_sales(
        make_feed(spark, january, {**february, "sale_id": "2"}, march, first_row=10)
    )
    second = merges.reload_months(store, batch_df)
    assert get_written_months(first, second, merges.SALES) == ["2023-02", "2023-03"]
    assert collect_sorted_values(second.table(merges.SALES), "row_no") == [1, 2, 11, 12]
    assert merges.reload_months(store, batch_df).folders(
        merges.SALES
    ) == second.folders(merges.SALES)


def test_upsert_moves_sale_to_new_partition_when_date_is_corrected(spark, store):
    first = merges.upsert_sales(
        store,
        filter_valid_rows(
            make_feed(spark, {}, {"sale_id": "2", "sale_date": "1-6-23"})
        ),
    )
    stale_row = {"sale_id": "2", "received_at": "2020-01-01T00:00"}
    batch_df = make_feed(
        spark, {"sale_date": "1-2-23"}, {"quantity": "0"}, stale_row, first_row=10
    )
    second = merges.upsert_sales(store, filter_valid_rows(batch_df))
    current_sales = rows_of(second.table(merges.CURRENT_SALES), "sale_id", "sale_date")
    assert current_sales == [("1", day("2023-02-01")), ("2", day("2023-06-01"))]
    assert get_written_months(first, second, merges.CURRENT_SALES) == ["2023-02"]


def test_upsert_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    valid_df = filter_valid_rows(read_feed(spark, awkward_dir))
    full_load = merges.upsert_sales(Store(spark, tmp_path / "whole"), valid_df)
    batched_store = Store(spark, tmp_path / "pieces")
    for year in (2024, 2025, 2023):
        merges.upsert_sales(
            batched_store, valid_df.filter(f"year(received_at) = {year}")
        )
    assert rows_of(batched_store.release().table(merges.CURRENT_SALES)) == rows_of(
        full_load.table(merges.CURRENT_SALES)
    )


def test_retailer_upsert_preserves_surrogate_keys_and_ignores_stale_batches(
    spark, store
):
    first_df = make_feed(spark, {"retailer_id": "9"}, {"retailer_id": "7"})
    second_df = make_feed(
        spark, {"retailer_id": "1"}, {"retailer_id": "7", "channel": ""}, first_row=10
    )
    for batch_df in (first_df, second_df, first_df):
        merges.upsert_retailers(store, filter_valid_rows(batch_df))
    retailers = rows_of(
        store.release().table(merges.CURRENT_RETAILERS),
        "retailer_key",
        "retailer_id",
        "channel",
    )
    assert retailers == [(1, "9", "Online"), (2, "7", None), (3, "1", "Online")]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, store
):
    for batch_id, dates in enumerate([["1-1-23", "1-2-23"], ["2-2-23"]]):
        with store.draft() as draft:
            sales_df = valid_sales(
                make_feed(spark, *({"sale_date": date} for date in dates))
            )
            draft.append("split", merges.with_sale_month(sales_df), merges.SALE_MONTH)
            draft.append("plain", sales_df)
            before = draft.commit("stream", batch_id)
    after = merges.compact(store)
    assert get_written_months(before, after, "split") == ["2023-02"]
    assert [len(after.folders(name)) for name in ("split", "plain")] == [2, 1]
    assert all(
        rows_of(after.table(name)) == rows_of(before.table(name))
        for name in before.tables
    )
    assert after.has_applied("stream", 1)


def test_replay_loads_each_recovered_sale_once(spark, store):
    slash_date = {"sale_date": "15/01/2023"}
    feed_df = make_feed(
        spark,
        {},
        slash_date,
        {**slash_date, "sale_id": "2"},
        {"sale_id": "3", "sale_date": "?"},
        {**slash_date, "price": ""},
    )
    replay.load_with_quarantine(store, feed_df)
    release = replay.replay_bad_dates(store, ["dd/mm/yyyy"])
    assert collect_sorted_values(release.table(replay.LOADED_SALES), "row_no") == [1, 3]
    assert rows_of(release.table(REJECTED_ROWS), "row_no", "reason") == [
        (4, "bad_date"),
        (5, "bad_price"),
    ]
    assert rows_of(replay.recovered_rows(release), "row_no", "already_loaded") == [
        (2, True),
        (3, False),
    ]
    assert replay.replay_bad_dates(store, ["dd/mm/yyyy"]).version == release.version


def test_upsert_shuffles_only_small_partitions_before_writing(
    spark, store, as_if_large
):
    feed_df = make_feed(
        spark,
        *(
            {"sale_id": str(n), "sale_date": "1-1-23" if n > 3 else "1-1-99"}
            for n in range(500)
        ),
    )
    release = merges.upsert_sales(store, filter_valid_rows(feed_df))
    large_df, small_df = (
        release.table(merges.CURRENT_SALES, parts=[month])
        for month in ("2023-01", "1999-01")
    )
    assert (large_df.count(), small_df.count()) == (496, 4)
    assert len(large_df.inputFiles()) > len(small_df.inputFiles()) == 1


def test_reload_writes_large_partition_as_multiple_files(spark, store, as_if_large):
    for sale_ids in (range(40), range(30, 50)):
        feed_df = make_feed(
            spark,
            *({"sale_id": str(sale_id)} for sale_id in sale_ids),
            first_row=sale_ids[0],
        )
        sales_df = merges.reload_months(store, valid_sales(feed_df)).table(merges.SALES)
        assert len(sales_df.inputFiles()) > 1
    assert collect_sorted_values(sales_df, "row_no") == list(range(50))
