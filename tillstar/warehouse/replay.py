"""Reprocess quarantined sales with additional date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_date_as
from tillstar.operators.cleaning import (
    STANDARD_RULES,
    FeedRules,
    clean_columns,
    deduplicate_sales,
    rejected_rows,
    valid_sales,
)
from tillstar.operators.joins import join_null_safe
from tillstar.schema import FEED_FIELDS
from tillstar.scratch import materialize, scratch_scope
from tillstar.sources.store import Release, Store
from tillstar.warehouse.loads import REJECTED_ROWS

LOADED_SALES = "loaded_sales"
RECOVERED_ROWS = "recovered_rows"


def load_with_quarantine(
    store: Store, feed_df: DataFrame, rules: FeedRules = STANDARD_RULES
) -> Release:
    """Load a feed's valid sales and quarantine its rejected rows with their raw values."""
    with store.draft() as draft:
        draft.write_all(
            replace={
                LOADED_SALES: valid_sales(feed_df, rules),
                REJECTED_ROWS: rejected_rows(feed_df, rules),
            }
        )
        return draft.commit()


def replay_bad_dates(
    store: Store, date_formats: Sequence[str], rules: FeedRules = STANDARD_RULES
) -> Release:
    """Move ``bad_date`` rows that parse with one of the formats, such as ``dd/mm/yyyy``, to ``loaded_sales``.

    A sale that was also sent with a valid date is not loaded again. Every row removed from quarantine
    is logged in ``recovered_rows``, where ``already_loaded`` flags those that matched an existing sale.
    """
    parsed_date = F.coalesce(
        *(
            parse_date_as(F.col("sale_date"), date_format)
            for date_format in date_formats
        )
    )
    with scratch_scope(), store.draft() as draft:
        quarantined_df = draft.table(REJECTED_ROWS).withColumn(
            "new_date", F.when(F.col("reason") == "bad_date", parsed_date)
        )
        parsed_df = quarantined_df.filter("new_date IS NOT NULL")
        if parsed_df.isEmpty():
            return store.release()
        cleaned_df = clean_columns(parsed_df, rules).withColumn(
            "sale_date", F.col("new_date")
        )
        recovered_df = materialize(cleaned_df.select("row_no", *FEED_FIELDS))

        existing_df = join_null_safe(
            draft.table(LOADED_SALES),
            recovered_df.select(*FEED_FIELDS),
            FEED_FIELDS,
            "left_semi",
        )
        existing_df = existing_df.select(
            *FEED_FIELDS, F.lit(True).alias("already_loaded")
        )
        replay_log_df = materialize(
            join_null_safe(recovered_df, existing_df, FEED_FIELDS, "left").fillna(False)
        )
        draft.write_all(
            append={
                LOADED_SALES: deduplicate_sales(
                    replay_log_df.filter("NOT already_loaded")
                ),
                RECOVERED_ROWS: replay_log_df,
            },
            replace={
                REJECTED_ROWS: quarantined_df.filter("new_date IS NULL").drop(
                    "new_date"
                )
            },
        )
        return draft.commit()


def recovered_rows(release: Release) -> DataFrame:
    """Return the log of rows recovered by all replays so far."""
    template_df = release.table(LOADED_SALES).withColumn("already_loaded", F.lit(False))
    return release.table(RECOVERED_ROWS, if_absent=template_df.schema)
