"""Tests for streaming jobs across micro-batches, including crash recovery."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import to_arrow_table, make_feed_rows, rows_of, collect_sorted_values
from tillstar.operators.cleaning import filter_valid_rows
from tillstar.schema import FEED_SCHEMA
from tillstar.sources.store import Draft
from tillstar.streaming import reports, sink
from tillstar.warehouse.loads import quarantine_summary
from tillstar.warehouse.merges import SALES, compact


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox, store):
    """Write rows to the inbox, run a streaming job on all available input, and return the latest release."""

    def run(job, rows, schema=FEED_SCHEMA, **options):
        if rows:
            pq.write_table(
                to_arrow_table(rows, schema), inbox / f"{uuid.uuid4()}.parquet"
            )
        job(
            spark.readStream.schema(schema).parquet(str(inbox)),
            store,
            availableNow=True,
            **options,
        ).awaitTermination()
        return store.release()

    return run


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_batch_is_processed_exactly_once_after_crash(
    deliver, monkeypatch, crash_after_commit
):
    job = reports.keep_month_channel_sales
    original_commit = Draft.commit

    def crashing_commit(*args):
        if crash_after_commit:
            original_commit(*args)
        raise OSError("power cut")

    deliver(job, make_feed_rows({}))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "commit", crashing_commit)
        deliver(job, make_feed_rows({}, {"quantity": "10"}))
    assert collect_sorted_values(
        deliver(job, []).table(reports.MONTH_CHANNEL_SALES), "total_quantity"
    ) == [11]
    release = deliver(
        job,
        make_feed_rows({"quantity": "10"}, {"quantity": "100"}, {"quantity": "100"}),
    )
    assert collect_sorted_values(
        release.table(reports.MONTH_CHANNEL_SALES), "total_quantity"
    ) == [111]


def test_deduplicates_sales_across_consecutive_batches(spark, inbox, store):
    for file_index in range(4):
        rows = make_feed_rows({}, {"sale_id": f"2{file_index}"})
        pq.write_table(
            to_arrow_table(rows, FEED_SCHEMA), inbox / f"{file_index}.parquet"
        )
    feed_df = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(inbox))
    )
    reports.keep_month_channel_sales(
        feed_df, store, availableNow=True
    ).awaitTermination()
    snapshots = (
        store.release(version).table(reports.MONTH_CHANNEL_SALES)
        for version in store.versions()
    )
    assert [
        collect_sorted_values(report_df, "total_quantity") for report_df in snapshots
    ] == [[2], [3], [4], [5]]


def test_deduplication_respects_column_boundaries(deliver):
    pairs = [("Acme", ""), ("", "Acme"), ("Ac", "me"), ("A", "cme"), (None, "Acme")]
    rows = make_feed_rows(
        *({"brand": brand, "category": category} for brand, category in pairs)
    )
    report_df = deliver(reports.keep_month_channel_sales, rows).table(
        reports.MONTH_CHANNEL_SALES
    )
    assert collect_sorted_values(report_df, "total_quantity") == [4]


def test_on_time_sale_is_counted_when_late_duplicate_is_read_first(deliver):
    deliver(
        reports.keep_daily_sales,
        make_feed_rows(*[{"received_at": "2023-01-23T00:00"}] * 2, first_row=5),
    )
    release = deliver(
        reports.keep_daily_sales, make_feed_rows({"received_at": "2023-01-22T23:59"})
    )
    assert rows_of(
        release.table(reports.DAILY_SALES), "sale_count", "total_sales", "late_rows"
    ) == [(1, 15, 2)]
    assert rows_of(release.table(reports.LATE_ROWS), "row_no", "product_name") == [
        (5, "Kettle"),
        (6, "Kettle"),
    ]


def test_append_batch_applies_tiered_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(sink, "FOLDERS_PER_MERGE", 2)
    draft, folder_counts = store.draft(), []
    for batch_id in range(8):
        sink.append_batch(draft, "rows", spark.range(batch_id, batch_id + 1))
        folder_counts.append(len(draft.folders("rows")))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1] and collect_sorted_values(
        draft.table("rows"), "id"
    ) == list(range(8))
