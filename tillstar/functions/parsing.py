"""Turn feed text into typed values. Unreadable text gives null, whatever ``spark.sql.ansi.enabled`` says."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import PRICE_TYPE

# Two-digit years at or above the pivot mean 19xx, as in POSIX. Spark's ``yy`` pattern would parse them as 20xx.
TWO_DIGIT_YEAR_PIVOT = "69"

# Regex for each date format token. Years start at 1000.
_DATE_PART_PATTERNS = {
    "yyyy": "([1-9][0-9]{3})",
    "mm": "([0-9]{2})",
    "dd": "([0-9]{2})",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Anchoring with ``$`` would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    """Check whether the string consists solely of one or more ASCII digits. Never returns null."""
    return text.isNotNull() & _is_full_match(text, "[0-9]+")


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def parse_quantity(text: Column) -> Column:
    """Parse a signed 32-bit integer, allowing surrounding whitespace."""
    return F.when(_is_full_match(text, r"\s*[+-]?[0-9]+\s*"), text.try_cast("int"))


def parse_price(text: Column, keep_sign: bool = False) -> Column:
    """Parse the string's digits and dots as a price with four decimal places, or 0 if it has neither.

    Currency symbols, commas and minus signs are all stripped, so ``-12,50 EUR`` parses as 1250. Because that
    turns a refund into a sale, ``keep_sign`` makes any price containing a minus sign negative instead.
    """
    numeric_text = F.coalesce(F.regexp_replace(text, "[^0-9.]+", ""), F.lit(""))
    price = F.coalesce(F.nullif(numeric_text, F.lit("")), F.lit("0")).try_cast(
        PRICE_TYPE
    )
    return F.when(text.contains("-"), -price).otherwise(price) if keep_sign else price


def parse_date(text: Column) -> Column:
    """Parse a date in ``d-m-yy`` or ``yyyy-mm-dd`` format."""
    year = F.substring(text, -2, 2)
    day_first_as_iso = F.concat(
        F.when(year >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20"),
        F.concat_ws(
            "-",
            year,
            F.substring_index(F.substring_index(text, "-", 2), "-", -1),
            F.substring_index(text, "-", 1),
        ),
    )
    return (
        F.when(_is_full_match(text, "[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}"), day_first_as_iso)
        .when(_is_full_match(text, "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"), text)
        .try_cast("date")
    )


def parse_date_as(text: Column, date_format: str) -> Column:
    """Parse a date in a fixed-width format made of ``dd``, ``mm``, ``yyyy`` and separators."""
    tokens = re.split("(yyyy|mm|dd)", date_format)
    date_parts = [token for token in tokens if token in _DATE_PART_PATTERNS]
    if sorted(date_parts) != sorted(_DATE_PART_PATTERNS):
        raise ValueError(
            f"a date format needs dd, mm and yyyy once each, got {date_format!r}"
        )
    pattern = "".join(
        _DATE_PART_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    iso_replacement = "-".join(
        f"${date_parts.index(part) + 1}" for part in _DATE_PART_PATTERNS
    )
    return F.when(
        _is_full_match(text, pattern), F.regexp_replace(text, pattern, iso_replacement)
    ).try_cast("date")
