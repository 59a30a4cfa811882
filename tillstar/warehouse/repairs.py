"""Repair a published star schema without a reload: roll back a delivery, or merge duplicate dimension rows.

Unaffected rows keep their surrogate keys, and deleted keys are never reused.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.operators.cleaning import STANDARD_RULES, FeedRules, filter_valid_rows
from tillstar.operators.joins import Lookup, look_up
from tillstar.operators.star import (
    ENCODED_FIELDS,
    encode_sales,
    keyed_products_and_retailers,
    number_facts,
    to_warehouse_star,
)
from tillstar.schema import FACTS, PRODUCTS, RETAILERS, Table
from tillstar.scratch import materialize, scratch_scope
from tillstar.sources.store import Release, Store
from tillstar.warehouse.loads import get_max_keys
from tillstar.warehouse.publish import SALE_ARRIVALS, Refusal, publish_star


def load_with_arrivals(
    store: Store,
    feed_df: DataFrame,
    rules: FeedRules = STANDARD_RULES,
    check: bool = True,
) -> Release:
    """Overwrite the warehouse with a star schema built from the feed, recording every arrival time of each sale.

    The arrival history lets :func:`roll_back_delivery` run without the original feed.
    """
    with scratch_scope():
        valid_df = filter_valid_rows(feed_df, rules)
        dimensions = keyed_products_and_retailers(valid_df)
        encoded_sales = encode_sales(valid_df, *dimensions)
        deduplicated_sales = encoded_sales.without_repeats(
            F.min("received_at").alias("first_time"),
            F.max("received_at").alias("last_time"),
            F.expr(
                "count(*) > greatest(1, least(2, count(received_at))) AS has_other_times"
            ),
        )
        sales_df = number_facts(
            deduplicated_sales,
            "first_time",
            F.nullif("last_time", "first_time").alias("last_time"),
            F.when(F.col("has_other_times"), F.struct(*ENCODED_FIELDS)).alias("resent"),
        )
        # Most sales have no arrivals besides the first and last, so only the rest are joined back to their source rows.
        resent_df = materialize(
            sales_df.filter("resent IS NOT NULL").select("sale_key", "resent.*")
        )
        matched_df = look_up(
            encoded_sales.rows,
            Lookup(resent_df, ENCODED_FIELDS, nulls_match=True),
            spread_by="row_no",
        )
        first_last_only_df = sales_df.filter("resent IS NULL")
        arrivals_df = (
            first_last_only_df.select("sale_key", "first_time")
            .union(first_last_only_df.select("sale_key", "last_time").dropna())
            .union(matched_df.select("sale_key", "received_at").distinct())
            .toDF(FACTS.key, "received_at")
        )
        return publish_star(
            store, to_warehouse_star(sales_df, *dimensions), check, arrivals=arrivals_df
        )


def roll_back_delivery(
    store: Store, start: str | datetime.date, end: str | datetime.date
) -> Release:
    """Roll back everything received from ``start`` (inclusive) to ``end`` (exclusive).

    A fact is deleted once all of its arrivals have been rolled back, by this call or earlier ones. A dimension row
    is deleted with the last fact that references it. Facts appended later have no recorded arrival and are kept.
    If nothing arrived in the period, no release is created. Raises :class:`Refusal` unless the star schema was
    loaded by :func:`load_with_arrivals`.
    """
    start_ts, end_ts = (
        F.lit(str(bound)).cast("timestamp_ntz") for bound in (start, end)
    )
    in_period = (
        (F.col("received_at") >= start_ts) & (F.col("received_at") < end_ts)
    ).eqNullSafe(True)
    with scratch_scope(), store.draft() as draft:
        if SALE_ARRIVALS not in draft.tables:
            raise Refusal("the warehouse has no record of when its sales arrived")
        star = draft.star()
        arrivals_df = draft.table(SALE_ARRIVALS)
        affected_keys_df = materialize(
            arrivals_df.filter(in_period).select(FACTS.key).distinct()
        )
        if affected_keys_df.isEmpty():
            return store.release()
        # For a small delivery, Spark broadcasts the affected keys, so neither arrivals nor facts are shuffled.
        other_arrivals_df = look_up(
            arrivals_df.filter(~in_period),
            Lookup(affected_keys_df, [FACTS.key]),
            spread_by="received_at",
        )
        deleted_keys_df = materialize(
            affected_keys_df.join(
                other_arrivals_df.select(FACTS.key).distinct(), FACTS.key, "left_anti"
            )
        )

        get_max_keys(draft, star)
        updated_tables = {
            FACTS.name: star.facts.join(deleted_keys_df, FACTS.key, "left_anti"),
            SALE_ARRIVALS: arrivals_df.filter(~in_period),
        }
        draft.write_all(replace=updated_tables)
        deleted_df = materialize(
            star.facts.join(deleted_keys_df, FACTS.key, "left_semi")
        )
        remaining_df = draft.table(FACTS.name)
        draft.write_all(
            replace={
                table.name: _prune_dimension(df, table.key, deleted_df, remaining_df)
                for table, df in star.dimensions()
            }
        )
        return draft.commit()


def _prune_dimension(
    dimension_df: DataFrame,
    key: str,
    deleted_facts_df: DataFrame,
    remaining_facts_df: DataFrame,
) -> DataFrame:
    """Drop dimension rows that were referenced only by deleted facts."""
    unused_keys_df = (
        deleted_facts_df.select(key)
        .distinct()
        .join(remaining_facts_df.select(key).distinct(), key, "left_anti")
    )
    return dimension_df.join(unused_keys_df, key, "left_anti")


def duplicate_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Map each duplicate row's key to ``survivor``, the lowest key among rows with identical attributes.

    The surviving rows themselves are excluded. Comparison is null-safe, and strings must match exactly.
    """
    attributes = [name for name in rows.columns if name != table.key]
    groups_df = rows.groupBy(*attributes).agg(
        F.min(table.key).alias("survivor"), F.count("*").alias("members")
    )
    survivors_df = materialize(groups_df.filter("members > 1").drop("members"))
    matched_df = look_up(
        rows, Lookup(survivors_df, attributes, nulls_match=True), spread_by=table.key
    )
    return materialize(
        matched_df.filter(F.col(table.key) != F.col("survivor")).select(
            table.key, "survivor"
        )
    )


def merge_duplicate_dimensions(store: Store) -> Release:
    """Deduplicate the product and retailer dimensions, and remap fact foreign keys to the surviving rows.

    No facts are added or dropped, and null or unmatched keys are left unchanged. A dimension without duplicates
    is not rewritten, and no release is created if neither has any.
    """
    with scratch_scope(), store.draft() as draft:
        star = draft.star()
        dimensions = {PRODUCTS: star.products, RETAILERS: star.retailers}
        mapping_dfs = run_concurrently(
            store.spark,
            [partial(duplicate_keys, *entry) for entry in dimensions.items()],
        )
        key_mappings = {
            table: df for table, df in zip(dimensions, mapping_dfs) if not df.isEmpty()
        }
        if not key_mappings:
            return store.release()

        key_lookups = {
            table.key: df.toDF(table.key, f"new_{table.key}")
            for table, df in key_mappings.items()
        }
        facts_df = look_up(
            star.facts,
            *(Lookup(df, [key], "left") for key, df in key_lookups.items()),
            spread_by=FACTS.key,
        )
        facts_df = facts_df.withColumns(
            {key: F.coalesce(f"new_{key}", key) for key in key_lookups}
        )
        merged_dimensions = {
            table.name: dimensions[table].join(df, table.key, "left_anti")
            for table, df in key_mappings.items()
        }
        get_max_keys(draft, star)
        draft.write_all(
            replace={
                **merged_dimensions,
                FACTS.name: facts_df.select(*star.facts.columns),
            }
        )
        return draft.commit()
