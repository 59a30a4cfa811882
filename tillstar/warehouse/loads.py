"""Load a feed into the warehouse as a full refresh or an incremental append."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics.reports import save_reports
from tillstar.concurrency import run_concurrently
from tillstar.operators.cleaning import (
    STANDARD_RULES,
    FeedRules,
    validate_feed,
    filter_valid_rows,
    valid_sales,
)
from tillstar.operators.joins import union_all
from tillstar.operators.star import (
    filter_new_rows,
    max_key,
    keyed_star,
    build_star_increment,
    star_without_repeats,
)
from tillstar.schema import (
    DATES,
    FACTS,
    FEED_FIELDS,
    PRODUCTS,
    RETAILERS,
    LazyStar,
    Star,
)
from tillstar.scratch import materialize, scratch_scope
from tillstar.sources.catalog import read_catalog_star, temporary_views
from tillstar.sources.csv_feed import Delivery, read_delivery
from tillstar.sources.database import Database, write_star
from tillstar.sources.store import Draft, Release, Store
from tillstar.warehouse.publish import FEED_PREFIX, Refusal, by_name, publish_star

REJECTED_ROWS = "rejected_rows"
UNREADABLE_RECORDS = "unreadable_records"


def star_of_feed(feed: DataFrame, rules: FeedRules = STANDARD_RULES) -> LazyStar:
    """Clean and validate a raw feed, then build a star schema with surrogate keys. Facts are built on first use."""
    return star_without_repeats(filter_valid_rows(feed, rules))


def full_refresh(
    store: Store, feed: DataFrame, rules: FeedRules = STANDARD_RULES, **publish_options
) -> Release:
    """Rebuild the warehouse from a feed. Surrogate keys restart at 1; a feed with no valid rows empties the warehouse.

    ``publish_options`` are passed to :func:`publish_star`.
    """
    with scratch_scope():
        return publish_star(store, star_of_feed(feed, rules), **publish_options)


def get_quarantine_store(store: Store) -> Store:
    """Return the store for the warehouse's rejected input, which has one release per load."""
    return Store(store.spark, f"{store.path}/quarantine")


def quarantine_tables(
    delivery: Delivery, rejected_rows: DataFrame
) -> dict[str, DataFrame]:
    """Return a delivery's unreadable records and rejected rows, with reasons, keyed by table name."""
    return {UNREADABLE_RECORDS: delivery.unreadable(), REJECTED_ROWS: rejected_rows}


def quarantine_summary(release: Release) -> DataFrame:
    """Count quarantined files, records and rows by rejection reason."""
    reasons = union_all(
        release.table(name).select("reason")
        for name in (UNREADABLE_RECORDS, REJECTED_ROWS)
    )
    return reasons.groupBy("reason").count().orderBy("reason")


def _quarantine_delivery(
    store: Store, delivery: Delivery, rejected_rows: DataFrame
) -> None:
    """Write the quarantine tables, then raise :class:`Refusal` if no file in the delivery was accepted."""
    with get_quarantine_store(store).draft() as draft:
        draft.write_all(replace=quarantine_tables(delivery, rejected_rows))
        draft.commit()
    if delivery.files.filter("accepted").isEmpty():
        raise Refusal("no readable file has all twelve columns")


def load_csv(store: Store, csv_path: str, rules: FeedRules = STANDARD_RULES) -> Release:
    """Run a full load: read, clean and validate CSV files, then build and publish the star schema.

    Raises :class:`Refusal` if no file is accepted or a constraint is violated. The quarantine is still written.
    """
    with scratch_scope():
        delivery = read_delivery(store.spark, csv_path)
        sales, rejected = validate_feed(delivery.feed(), rules)
        tasks = [
            partial(keyed_star, sales),
            partial(_quarantine_delivery, store, delivery, rejected),
        ]
        return publish_star(store, run_concurrently(store.spark, tasks)[0])


def load_csv_to_database(
    store: Store,
    csv_path: str,
    target: Database,
    rules: FeedRules = STANDARD_RULES,
    constraints: bool = False,
) -> Release:
    """Run :func:`load_csv`, then atomically replace the star schema's data in the target database.

    Existing tables keep their definitions and are populated by column name. ``store`` retains the quarantine and
    validated star schema, so a failed database write can be retried. A rejected load is published to neither.
    """
    release = load_csv(store, csv_path, rules)
    write_star(release.star(), target, constraints)
    return release


def report_on(release: Release) -> dict[str, DataFrame]:
    """Save the standard reports to ``reports/v<release>`` under the warehouse path, so each load keeps its own."""
    store = release.store
    with temporary_views(release.star()) as prefix:
        return save_reports(
            read_catalog_star(store.spark, prefix),
            f"{store.path}/reports/v{release.version}",
        )


def load_and_report(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    rules: FeedRules = STANDARD_RULES,
) -> dict[str, DataFrame]:
    """Load CSV files into the warehouse at ``output_path``, then generate reports with :func:`report_on`."""
    return report_on(load_csv(Store(spark, output_path), csv_path, rules))


def feed_fingerprint(feed: DataFrame) -> str:
    """Compute a fingerprint of a feed's contents that is independent of row order and file layout."""
    # Spark's hash skips nulls, so include null flags to distinguish the same value in adjacent columns.
    row_hash = F.xxhash64(*FEED_FIELDS, *map(F.isnull, FEED_FIELDS))
    row_count, checksum = feed.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{checksum}"


def get_max_keys(draft: Draft, star: Star) -> dict[str, int]:
    """Return each table's maximum surrogate key, scanning the table only if no earlier append recorded it."""
    tables = {PRODUCTS: star.products, RETAILERS: star.retailers, FACTS: star.facts}
    for table, rows in tables.items():
        if table.name not in draft.counters:
            draft.counters[table.name] = max_key(rows, table.key)
    return {table.name: draft.counters[table.name] for table in tables}


def prepare_star_increment(draft: Draft, star: Star, sales: DataFrame) -> Star:
    """Build the star schema rows to append for materialized valid sales, and record the new max keys in the draft."""
    max_keys = get_max_keys(draft, star)
    increment = build_star_increment(star, sales, max_keys)
    counts = run_concurrently(
        draft.store.spark,
        [increment.products.count, increment.retailers.count, increment.facts.count],
    )
    draft.counters |= {
        name: last_key + count
        for (name, last_key), count in zip(max_keys.items(), counts)
    }
    return increment


def append_sales(draft: Draft, star: Star, sales: DataFrame) -> None:
    """Append valid sales and any missing dimension rows to the draft's star schema."""
    draft.write_all(
        append=by_name(
            prepare_star_increment(draft, star, materialize(sales.drop("sale_id")))
        )
    )


def _append_once(store: Store, name: str, sales: DataFrame) -> Release:
    with scratch_scope(), store.draft() as draft:
        if draft.has_applied(FEED_PREFIX + name):
            return store.release()
        append_sales(draft, draft.star(), sales)
        return draft.commit(FEED_PREFIX + name)


def append_feed(
    store: Store,
    feed: DataFrame,
    name: str | None = None,
    rules: FeedRules = STANDARD_RULES,
) -> Release:
    """Append a feed's sales to the warehouse without rewriting existing rows.

    A feed already appended since the last full load, identified by ``name`` or else by its fingerprint, is skipped.
    Sales are not deduplicated across different feeds, and string lengths are not validated.
    """
    return _append_once(store, name or feed_fingerprint(feed), valid_sales(feed, rules))


def append_csv(
    store: Store, csv_path: str, rules: FeedRules = STANDARD_RULES
) -> Release:
    """Append valid sales from CSV files as :func:`append_feed` does, and quarantine rejected input.

    Raises :class:`Refusal` if no file is accepted.
    """
    with scratch_scope():
        delivery = read_delivery(store.spark, csv_path)
        sales, rejected = validate_feed(delivery.feed(), rules)
        _quarantine_delivery(store, delivery, rejected)
        return _append_once(store, feed_fingerprint(delivery.feed()), sales)


def insert_missing_dates(store: Store, dates: DataFrame) -> Release:
    """Insert dates missing from the date dimension, leaving existing rows unchanged."""
    with store.draft() as draft:
        draft.append(
            DATES.name,
            filter_new_rows(
                dates, draft.table(DATES.name, if_absent=DATES.schema), DATES.key
            ),
        )
        return draft.commit()
