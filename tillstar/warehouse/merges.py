"""Merge deliveries into stored tables. Merges are idempotent: reapplying a delivery changes no rows.

Sales are partitioned by sale month, so a delivery rewrites only the partitions it changes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import year_and_month
from tillstar.functions.money import total_sales
from tillstar.operators.joins import join_null_safe, union_all
from tillstar.operators.ordering import number_rows
from tillstar.operators.picking import latest_per_key
from tillstar.operators.sieve import filter_possible_matches
from tillstar.operators.star import RETAILER, max_key
from tillstar.schema import ARRIVAL_ORDER, FEED_FIELDS
from tillstar.scratch import materialize, scratch_scope
from tillstar.sources.store import Draft, Release, Store

SALES = "sales"
CURRENT_SALES = "current_sales"
CURRENT_RETAILERS = "current_retailers"
SALE_MONTH = "sale_month"
# Months below this fraction of a write are rebalanced first, which bounds the number of output files per task.
LARGE_MONTH_SHARE = 0.01


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Add the ``sale_month`` partition column, with values such as ``2024-03``."""
    return sales.withColumn(
        SALE_MONTH, F.substring(F.col("sale_date").cast("string"), 1, 7)
    )


def _count_sales_by_month(sales: DataFrame) -> Counter[str]:
    """Count sales per month partition. The result is safe to collect, since it has only one row per month."""
    return Counter(dict(with_sale_month(sales).groupBy(SALE_MONTH).count().collect()))


def _replace_months(
    draft: Draft, table: str, sales: DataFrame, month_counts: Counter[str]
) -> None:
    """Replace the given month partitions, using their approximate row counts to shuffle only the small ones."""
    min_rows = LARGE_MONTH_SHARE * month_counts.total()
    large_months = [month for month, count in month_counts.items() if count >= min_rows]
    draft.replace_parts(
        table, with_sale_month(sales), SALE_MONTH, month_counts, large_months
    )


def filter_new_sales(release: Release, sales: DataFrame) -> DataFrame:
    """Materialize and return the valid sales that are not already stored. Only their month partitions are read."""
    sales = materialize(sales)
    if not release.folders(SALES):
        return sales
    existing = release.table(SALES, parts=_count_sales_by_month(sales)).select(
        *FEED_FIELDS
    )
    # Prefilter existing sales so only potential duplicates are shuffled, however large the history is.
    return materialize(
        join_null_safe(
            sales,
            filter_possible_matches(existing, sales, FEED_FIELDS),
            FEED_FIELDS,
            "left_anti",
        )
    )


def reload_months(store: Store, sales: DataFrame) -> Release:
    """Insert valid sales, however late, rewriting only the month partitions that gain rows. Resent sales are skipped."""
    with scratch_scope(), store.draft() as draft:
        new_sales = filter_new_sales(draft, sales)
        month_counts = _count_sales_by_month(new_sales)
        existing = draft.table(SALES, if_absent=new_sales.schema, parts=month_counts)
        _replace_months(
            draft,
            SALES,
            existing.unionByName(new_sales),
            month_counts + _count_sales_by_month(existing),
        )
        return draft.commit()


def month_changes(before: Release, after: Release) -> DataFrame:
    """Return monthly row counts for both releases, a ``rewritten`` flag if they differ, and revenue in ``after``."""
    before_totals = (
        before.table(SALES)
        .groupBy(*year_and_month())
        .agg(F.count("*").alias("rows_before"))
    )
    after_totals = (
        after.table(SALES)
        .groupBy(*year_and_month())
        .agg(F.count("*").alias("rows_after"), total_sales())
    )
    return (
        after_totals.join(before_totals, ["year", "month"], "left")
        .fillna(0)
        .withColumn("rewritten", F.col("rows_before") != F.col("rows_after"))
        .select(
            "year", "month", "rows_before", "rows_after", "rewritten", "total_sales"
        )
    )


def upsert_sales(store: Store, delivery: DataFrame) -> Release:
    """Upsert valid feed rows by ``sale_id``, keeping the most recently received row across all deliveries."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    with scratch_scope(), store.draft() as draft:
        incoming = materialize(
            latest_per_key(delivery.select(*FEED_FIELDS, *ARRIVAL_ORDER), ["sale_id"])
        )
        matched = materialize(
            filter_possible_matches(
                draft.table(CURRENT_SALES, if_absent=incoming.schema),
                incoming,
                ["sale_id"],
            )
            .join(incoming.select("sale_id", arrival_order.alias("offer")), "sale_id")
            .select(
                "sale_id",
                "sale_date",
                (F.col("offer") > arrival_order).alias("replaced"),
            )
        )
        upserts, superseded = incoming, materialize(matched.filter("replaced"))
        if not (stale_updates := matched.filter("NOT replaced")).isEmpty():
            upserts = materialize(incoming.join(stale_updates, "sale_id", "left_anti"))

        # A date correction can move a sale to another partition, so rewrite its previous month as well.
        month_counts = _count_sales_by_month(union_all([upserts, superseded]))
        existing = draft.table(
            CURRENT_SALES, if_absent=incoming.schema, parts=month_counts
        )
        merged = existing.join(superseded, "sale_id", "left_anti").unionByName(upserts)
        _replace_months(
            draft, CURRENT_SALES, merged, month_counts + _count_sales_by_month(existing)
        )
        return draft.commit()


def upsert_retailers(store: Store, delivery: DataFrame) -> Release:
    """Upsert each retailer's most recently received attributes (SCD Type 1), preserving its surrogate key."""
    with scratch_scope(), store.draft() as draft:
        retailer_rows = delivery.select(
            *RETAILER.identity, *ARRIVAL_ORDER
        ).withColumnRenamed("retailer_name", "name")
        incoming = materialize(
            latest_per_key(
                retailer_rows, ["retailer_id"], F.min("row_no").alias("first_row")
            )
        )
        schema_template = retailer_rows.withColumn(
            RETAILER.key, F.lit(None).cast("bigint")
        )
        existing = draft.table(CURRENT_RETAILERS, if_absent=schema_template.schema)

        new_retailers = incoming.join(existing, "retailer_id", "left_anti")
        inserts = number_rows(
            new_retailers,
            RETAILER.key,
            ["first_row"],
            after=max_key(existing, RETAILER.key),
        )
        versions = union_all([existing, inserts, incoming]).withColumnRenamed(
            RETAILER.key, "given_key"
        )
        merged = latest_per_key(
            versions, ["retailer_id"], F.max("given_key").alias(RETAILER.key)
        )
        draft.replace(CURRENT_RETAILERS, merged.select(*existing.columns))
        return draft.commit()


def retailer_changes(before: Release, after: Release) -> DataFrame:
    """Return the retailers in ``after``, each labeled ``inserted``, ``updated`` or ``unchanged``."""
    attributes = ["name", "channel", "location"]
    previous = before.table(CURRENT_RETAILERS).select(
        "retailer_id", F.struct(*attributes).alias("earlier")
    )
    change_type = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier").eqNullSafe(F.struct(*attributes)), "unchanged")
        .otherwise("updated")
    )
    joined = after.table(CURRENT_RETAILERS).join(previous, "retailer_id", "left")
    return joined.select(
        "retailer_id", RETAILER.key, *attributes, change_type.alias("change_type")
    )


def compact(store: Store, tables: Sequence[str] = ()) -> Release:
    """Compact the small files left by appends in the given tables, or in all tables by default.

    The data is unchanged. Any stream writing to the store must be stopped during compaction and can resume afterwards.
    """
    with store.draft() as draft:
        for name in tables or list(draft.tables):
            partitions = draft.scattered_parts(name)
            if "" in partitions:
                draft.replace(name, draft.table(name).hint("rebalance"))
            elif partitions:
                partition_column = (
                    draft.folders(name)[-1].rpartition("/")[2].partition("=")[0]
                )
                partition_value = F.regexp_extract(
                    "_metadata.file_path", "=([^/]*)/[^/]*$", 1
                )
                draft.replace_parts(
                    name,
                    draft.table(name, parts=partitions).withColumn(
                        partition_column, partition_value
                    ),
                    partition_column,
                    partitions,
                )
        return draft.commit()
