"""End-to-end tests of loads, from CSV files to saved reports, through the Python API and the CLI."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    in_order,
    make_feed,
    make_star,
    rows_of,
    collect_sorted_values,
)
from tillstar import cli
from tillstar.operators.cleaning import clean_sales, validate_sales
from tillstar.operators.constraints import (
    constraint_violations,
    column_violations,
    foreign_key_violations,
    primary_key_violations,
)
from tillstar.sources import catalog
from tillstar.sources.store import Store
from tillstar.sources.tables import read_staged_star
from tillstar.warehouse import loads

# Covers a duplicate detectable only after cleaning, a reused sale ID, one product ID with two names, one name
# with two IDs, January sales in three years, null grouping keys, a tie, and one row per rejection reason.
SAMPLE_CSV = f"""{HEADER}
1,10,Kettle,Acme,Kitchen,7,North,Online,,2,$15.00,15-01-23
1,10,Kettle,Acme,Kitchen,7,North,Online,,2,15USD,2023-01-15
2,11,Toaster,Acme,Kitchen,7,North,Online,,1,50,1-1-99
3,12,Kettle,Bolt,Kitchen,8,North,In-store,Leeds,1,20.00,01-01-23
4,13,Whisk,Bolt,Kitchen,8,North,In-store,Leeds,3,-2.50,30-12-24
5,14,Lamp,,,9,South,,York,1,"1,200.50",29-02-00
5,10,Kettle XL,Acme,Kitchen,9,South,,York,1,25,03-01-21
6,,Kettle,Acme,Kitchen,7,North,Online,,1,15,15-01-23
7,10,Kettle,Acme,Kitchen,7,North,Online,,0,15,15-01-23
8,10,Kettle,Acme,Kitchen,7,North,Online,,1,free,15-01-23
9,10,Kettle,Acme,Kitchen,7,North,Online,,1,15,31-02-23
10,10
"""
VALID_STAR_ROWS = {
    "products": [(1, "Kettle", None, None)],
    "retailers": [(1, "North", "c" * 50, None)],
    "dates": ["2023-01-15"],
    "facts": [(1, 1, 1, "2023-01-15", 1, 15), (2, None, None, None, 1, 15)],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("load")
    (base_dir / "sales.csv").write_text(SAMPLE_CSV)
    cli.main(
        ["load", str(base_dir / "sales.csv"), str(base_dir / "warehouse"), "--reports"]
    )
    return Store(spark, base_dir / "warehouse")


def test_surrogate_keys_follow_file_order(loaded):
    star = loaded.release().star()
    assert [df.count() for df in star] == [6, 3, 6, 6]
    keys = rows_of(star.facts, "sale_id", "product_id", "retailer_id")
    assert keys == [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 4, 2), (5, 5, 3), (6, 6, 3)]
    assert all(df.schema == table.schema for table, df in star.tables())


def test_quarantine_summary_counts_rejection_reasons(loaded):
    summary_df = loads.quarantine_summary(loads.get_quarantine_store(loaded).release())
    reasons = ["bad_date", "bad_id", "bad_price", "bad_quantity", "malformed_row"]
    assert in_order(summary_df) == [(reason, 1) for reason in reasons]


def test_rejected_row_is_traceable_to_source_file(loaded):
    rejected_df = (
        loads.get_quarantine_store(loaded).release().table(loads.REJECTED_ROWS)
    )
    ((file, record_no, price),) = rows_of(
        rejected_df.filter("reason = 'bad_price'"), "file", "record_no", "price"
    )
    assert (
        file.endswith("/sales.csv")
        and price == "free"
        and price in SAMPLE_CSV.splitlines()[record_no]
    )


def test_saved_reports_are_sorted(loaded):
    def read_report(name):
        files = sorted(Path(loaded.path, "reports/v1", name).glob("part-*"))
        return [row for file in files for row in in_order(pq.read_table(file))]

    lamp_revenue = Decimal("1200.5")
    whisk_revenue = Decimal("7.5")
    assert read_report("sales_by_product") == [
        ("Lamp", lamp_revenue),
        ("Kettle", 50),
        ("Toaster", 50),
        ("Kettle XL", 25),
        ("Whisk", whisk_revenue),
    ]
    assert read_report("sales_by_month_channel") == [
        (1, "In-store", 20, 1),
        (1, "Online", 80, 3),
        (1, None, 25, 1),
        (2, None, lamp_revenue, 1),
        (12, "In-store", whisk_revenue, 3),
    ]
    assert read_report("top_products") == [
        ("North", "Kitchen", "Kettle", 50),
        ("North", "Kitchen", "Toaster", 50),
        ("South", "Kitchen", "Kettle XL", 25),
        ("South", None, "Lamp", lamp_revenue),
    ]


def test_cli_queries_warehouse(loaded, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "sql",
            loaded.path,
            "SELECT sum(price * quantity) FROM sales_fact JOIN product_dim USING (product_id)",
        ]
    )
    assert "1333.0000" in capsys.readouterr().out
    cli.main(
        [
            "report",
            loaded.path,
            "top_products",
            "--release",
            "1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert pq.read_table(tmp_path / "top").num_rows == 4
    cli.main(["run", "check_columns", awkward_dir])
    assert "max_length" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no such release"):
        cli.main(["report", str(tmp_path / "nowhere"), "top_products"])


def test_append_to_empty_warehouse_matches_full_load(loaded, store):
    cli.main(["append", str(Path(loaded.path).parent / "sales.csv"), store.path])
    assert list(map(rows_of, store.release().star())) == list(
        map(rows_of, loaded.release().star())
    )


def test_cli_audits_ingests_and_compacts(spark, tmp_path, capsys):
    landing_dir = tmp_path / "inbox"
    warehouse_path = str(tmp_path / "ingested")
    landing_dir.mkdir()
    (landing_dir / "sales.csv").write_text(SAMPLE_CSV)
    cli.main(["audit", str(landing_dir)])
    assert "sales.csv|true" in capsys.readouterr().out
    cli.main(
        [
            "watch",
            str(landing_dir),
            warehouse_path,
            "--keep-sign",
            "--id-fields",
            "sale_id",
        ]
    )
    cli.main(["compact", warehouse_path])
    cli.main(
        ["sql", warehouse_path, "SELECT sort_array(collect_list(sale_id)) FROM sales"]
    )
    assert "[1, 2, 3, 5, 5, 6]" in capsys.readouterr().out


def test_full_refresh_is_idempotent_and_invalid_feed_empties_warehouse(spark, store):
    feed_df = make_feed(spark, {}, {"product_name": "Lamp"})
    first, second = (
        loads.full_refresh(store, feed_df.repartition(num_partitions)).star()
        for num_partitions in (1, 2)
    )
    assert list(map(rows_of, first)) == list(map(rows_of, second))
    assert all(
        df.isEmpty()
        for df in loads.full_refresh(store, make_feed(spark, {"quantity": "0"})).star()
    )


def test_feed_can_be_appended_again_after_full_refresh(spark, store):
    feed_df = make_feed(spark, {"quantity": "7"}, {"quantity": "8"})
    loads.append_feed(store, feed_df)
    loads.full_refresh(store, make_feed(spark, {}))
    assert rows_of(
        loads.append_feed(store, feed_df).star().facts, "sale_id", "quantity"
    ) == [(1, 1), (2, 7), (3, 8)]


def test_renamed_files_are_not_ingested_twice(store, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    for name, line in zip("ab", SAMPLE_CSV.splitlines()[3:]):
        (landing_dir / f"{name}.csv").write_text(f"{HEADER}\n{line}\n")
    loads.append_csv(store, landing_dir)
    (landing_dir / "a.csv").rename(landing_dir / "z.csv")
    assert loads.append_csv(store, landing_dir).star().facts.count() == 2


def test_fingerprint_distinguishes_feeds_with_duplicate_rows_or_swapped_values(spark):
    row_overrides = [
        {},
        {"quantity": "2"},
        {"brand": None, "category": "A"},
        {"brand": "A", "category": None},
    ]
    assert (
        len(
            {
                loads.feed_fingerprint(make_feed(spark, overrides, overrides))
                for overrides in row_overrides
            }
        )
        == 4
    )


def test_single_pass_constraint_check_matches_detailed_checks(spark, awkward_dir):
    staged_star = read_staged_star(spark, awkward_dir)
    pk_violations = rows_of(
        primary_key_violations(staged_star).groupBy("table_name").sum("row_count")
    )
    fk_violations = rows_of(
        foreign_key_violations(staged_star).groupBy("column_name").sum("fact_rows")
    )
    assert set(rows_of(constraint_violations(staged_star))) == {
        *rows_of(column_violations(staged_star).filter("violations > 0")),
        *(
            (table, None, "primary_key", row_count)
            for table, row_count in pk_violations
        ),
        *(
            ("sales_fact", column, "foreign_key", row_count)
            for column, row_count in fk_violations
        ),
    }


def test_rerunning_catalog_setup_preserves_rows(spark, tmp_path):
    star = make_star(spark, **VALID_STAR_ROWS)
    catalog.create_star_tables(spark, "shop", tmp_path)
    catalog.insert_star(star, "shop")
    catalog.create_star_tables(spark, "shop", tmp_path)
    assert list(map(rows_of, catalog.read_catalog_star(spark, "shop."))) == list(
        map(rows_of, star)
    )


def test_interrupted_load_and_restart_shuffle_only_narrow_sales_rows(
    spark, store, shuffles
):
    def interrupt_load(step):
        raise InterruptedError(step)

    feed_df = make_feed(spark, {}, {}, {"sale_id": "2"})
    with pytest.raises(InterruptedError):
        loads.full_refresh(store, feed_df, on_step=interrupt_load)
    assert store.versions() == []
    assert collect_sorted_values(
        loads.full_refresh(store, feed_df).star().facts, "sale_id"
    ) == [1, 2]
    assert shuffles and not any(
        {"price", "product_name"} <= columns for columns in shuffles
    )
