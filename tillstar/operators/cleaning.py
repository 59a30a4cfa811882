"""Stages that prepare a raw sales feed for loading: clean, deduplicate, check ids and validate.

A feed has the twelve string fields of :data:`tillstar.schema.FEED_FIELDS` and a unique ``row_no``.
A cleaned row is *valid* if it passes every rule; the *valid sales* are the deduplicated valid rows.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import (
    blank_to_null,
    is_digits,
    parse_date,
    parse_price,
    parse_quantity,
)
from tillstar.operators.ordering import number_rows
from tillstar.schema import FEED_FIELDS, ID_FIELDS
from tillstar.scratch import materialize

NAME_FIELDS = ("product_name", "retailer_name")
OPTIONAL_FIELDS = ("brand", "category", "channel", "location")


@dataclass(frozen=True)
class FeedRules:
    """Per-source settings: which fields must contain only digits, and whether prices keep their minus sign."""

    id_fields: Sequence[str] = ID_FIELDS
    keep_sign: bool = False

    def __hash__(self) -> int:
        return hash((*self.id_fields, self.keep_sign))


STANDARD_RULES = FeedRules()


class ValidationResult(NamedTuple):
    """The rows that passed a stage, and the rejected rows with their ``reason``."""

    kept: DataFrame
    dropped: DataFrame


@functools.cache
def _parsed_fields(keep_sign: bool) -> Mapping[str, Column]:
    return {
        "quantity": parse_quantity(F.col("quantity")),
        "price": parse_price(F.col("price"), keep_sign),
        "sale_date": parse_date(F.col("sale_date")),
    }


def clean_columns(feed_df: DataFrame, rules: FeedRules = STANDARD_RULES) -> DataFrame:
    """Parse the measures and date, convert blank attributes to null, and fill null names with empty strings.

    Ids and extra columns pass through unchanged. Strings are neither trimmed nor case-folded.
    """
    parsed_cols = _parsed_fields(rules.keep_sign)
    normalized_cols = {name: F.coalesce(name, F.lit("")) for name in NAME_FIELDS}
    normalized_cols |= {name: blank_to_null(F.col(name)) for name in OPTIONAL_FIELDS}
    # With a plain projection, Catalyst would duplicate the parsers in every downstream predicate on these columns.
    parsed_once = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in parsed_cols.items())))
    )
    other_cols = [name for name in feed_df.columns if name not in parsed_cols]
    return (
        feed_df.withColumns(normalized_cols)
        .select(*other_cols, parsed_once)
        .select(*feed_df.columns)
    )


def deduplicate_sales(cleaned_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate on the twelve feed fields, returning each group's lowest ``row_no`` and the given aggregates.

    Partial aggregation combines duplicates before the shuffle, however many there are.
    """
    deduped_df = cleaned_df.groupBy(*FEED_FIELDS).agg(
        F.min("row_no").alias("row_no"), *aggregates
    )
    return deduped_df.select(
        "row_no", *(name for name in deduped_df.columns if name != "row_no")
    )


def has_valid_ids(id_fields: Sequence[str] = ID_FIELDS) -> Column:
    """Return whether all ``id_fields`` contain only digits. Never null."""
    return functools.reduce(
        operator.and_, (is_digits(F.col(name)) for name in id_fields), F.lit(True)
    )


def filter_valid_ids(df: DataFrame, id_fields: Sequence[str] = ID_FIELDS) -> DataFrame:
    """Keep the raw or cleaned rows whose ``id_fields`` all contain only digits."""
    return df.filter(has_valid_ids(id_fields))


def _invalid_value_conditions(
    quantity: Column, price: Column, sale_date: Column
) -> dict[str, Column]:
    return {
        "bad_quantity": quantity.isNull() | (quantity <= 0),
        "bad_price": price.isNull() | (price <= 0),
        "bad_date": sale_date.isNull(),
    }


@functools.cache
def faults(rules: FeedRules = STANDARD_RULES) -> Mapping[str, Column]:
    """Map each rejection reason, in order of precedence, to a never-null predicate on cleaned rows."""
    value_conditions = _invalid_value_conditions(
        F.col("quantity"), F.col("price"), F.col("sale_date")
    )
    return {"bad_id": ~has_valid_ids(rules.id_fields), **value_conditions}


def _first_failure_reason(conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def rejection_reason(rules: FeedRules = STANDARD_RULES) -> Column:
    """Return the first rejection reason for a cleaned row, or null if it is valid."""
    return _first_failure_reason(faults(rules))


def is_invalid(rules: FeedRules = STANDARD_RULES) -> Column:
    """Return whether a cleaned row fails any validation rule. Never null."""
    return functools.reduce(operator.or_, faults(rules).values())


def _split_valid_rejected(
    df: DataFrame, conditions: Mapping[str, Column]
) -> ValidationResult:
    is_rejected = functools.reduce(operator.or_, conditions.values())
    return ValidationResult(
        df.filter(~is_rejected),
        df.filter(is_rejected).withColumn("reason", _first_failure_reason(conditions)),
    )


def clean_sales(
    feed_df: DataFrame, rules: FeedRules = STANDARD_RULES
) -> ValidationResult:
    """Run the cleaning stage: clean the columns, deduplicate, and reject rows with invalid ids.

    The cleaned rows are materialized so the feed is parsed only once, even if both outputs are used.
    """
    return _split_valid_rejected(
        materialize(deduplicate_sales(clean_columns(feed_df, rules))),
        {"bad_id": faults(rules)["bad_id"]},
    )


def typed_values(df: DataFrame) -> dict[str, Column]:
    """Return typed quantity, price and date columns for raw or cleaned rows. Parsing preserves the sign."""
    dtypes = dict(df.dtypes)
    parsed_cols = _parsed_fields(keep_sign=True)
    return {
        name: value if dtypes[name] == "string" else F.col(name)
        for name, value in parsed_cols.items()
    }


def validate_sales(df: DataFrame) -> ValidationResult:
    """Run the validation stage: rows with a date and a positive quantity and price pass through unchanged."""
    return _split_valid_rejected(df, _invalid_value_conditions(**typed_values(df)))


def filter_valid_rows(
    feed_df: DataFrame, rules: FeedRules = STANDARD_RULES
) -> DataFrame:
    """Return the cleaned rows that pass every rule, including duplicates. Supports streaming DataFrames."""
    return clean_columns(feed_df, rules).filter(~is_invalid(rules))


def valid_sales(feed_df: DataFrame, rules: FeedRules = STANDARD_RULES) -> DataFrame:
    """Return ``row_no`` and the twelve cleaned fields for the sales that pass both cleaning and validation."""
    return deduplicate_sales(filter_valid_rows(feed_df, rules))


def _clean_with_raw_copy(feed_df: DataFrame, rules: FeedRules) -> DataFrame:
    return clean_columns(
        feed_df.withColumn("as_sent", F.struct(*feed_df.columns)), rules
    )


def _deduplicate_raw_rejects(invalid_df: DataFrame, rules: FeedRules) -> DataFrame:
    deduped_df = deduplicate_sales(
        invalid_df, F.min_by("as_sent", "row_no").alias("as_sent")
    )
    return deduped_df.select(rejection_reason(rules).alias("reason"), "as_sent.*")


def rejected_rows(feed_df: DataFrame, rules: FeedRules = STANDARD_RULES) -> DataFrame:
    """Return the first occurrence of each invalid row, with all its raw columns and its rejection ``reason``."""
    return _deduplicate_raw_rejects(
        _clean_with_raw_copy(feed_df, rules).filter(is_invalid(rules)), rules
    )


def validate_feed(
    feed_df: DataFrame, rules: FeedRules = STANDARD_RULES
) -> ValidationResult:
    """Compute :func:`valid_sales`, with a sequential ``sale_key``, and :func:`rejected_rows` in a single pass."""
    deduped_df = (
        _clean_with_raw_copy(feed_df, rules)
        .withColumn("as_sent", F.when(is_invalid(rules), F.col("as_sent")))
        .groupBy(*FEED_FIELDS, "as_sent")
        .agg(F.min("row_no").alias("row_no"))
    )
    # Sort invalid rows last so the valid rows get contiguous keys.
    numbered_df = number_rows(
        deduped_df.withColumn("faulty", F.isnotnull("as_sent")),
        "sale_key",
        ["faulty", "row_no"],
    )
    valid_df = numbered_df.filter("NOT faulty").drop("as_sent", "faulty")
    return ValidationResult(
        valid_df, _deduplicate_raw_rejects(numbered_df.filter("faulty"), rules)
    )
