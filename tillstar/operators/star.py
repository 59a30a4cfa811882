"""Split valid sales into three dimensions and a fact table, and replace their source ids with surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.functions.calendar import calendar_attributes
from tillstar.operators.cleaning import typed_values
from tillstar.operators.codes import collision_free_hash
from tillstar.operators.joins import (
    Lookup,
    group_and_look_up,
    coalesce_to_cores,
    join_null_safe,
    look_up,
)
from tillstar.operators.ordering import number_rows
from tillstar.schema import FACTS, PRODUCTS, RETAILERS, LazyStar, Star, Table
from tillstar.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """Mapping from feed columns to the product or retailer dimension.

    While a star schema is being built, members use the feed's column names and hold their surrogate key in
    ``key``. In the warehouse, the surrogate key takes the name of the source id.
    """

    table: Table
    key: str
    attributes: tuple[str, ...]

    @property
    def source_id(self) -> str:
        return self.table.key

    @property
    def identity(self) -> tuple[str, ...]:
        """The natural key columns. A source id that appears with two names yields two members."""
        return (self.source_id, *self.attributes)

    @property
    def code(self) -> str:
        """The hash column that replaces a member's natural key until its surrogate key is looked up."""
        return f"{self.key}_code"

    def _stored_names(self) -> dict[str, str]:
        renames = dict(zip((self.key, *self.attributes), self.table.columns))
        return {**renames, self.source_id: "source_id"}

    def to_stored(self, members: DataFrame) -> DataFrame:
        """Rename member columns to the warehouse schema. The source id, if present, becomes ``source_id``."""
        renames = self._stored_names().items()
        return members.select(
            *(F.col(old).alias(new) for old, new in renames if old in members.columns)
        )

    def from_stored(self, stored: DataFrame) -> DataFrame:
        """Rename warehouse columns back to the feed's names; the inverse of :meth:`to_stored`."""
        renames = self._stored_names().items()
        return stored.select(
            *(F.col(new).alias(old) for old, new in renames if new in stored.columns)
        )


PRODUCT = Dimension(PRODUCTS, "product_key", ("product_name", "brand", "category"))
RETAILER = Dimension(
    RETAILERS, "retailer_key", ("retailer_name", "channel", "location")
)

# Two encoded sales match on these columns if and only if they match on all twelve feed columns.
ENCODED_FIELDS = (
    "sale_id",
    PRODUCT.code,
    RETAILER.code,
    "quantity",
    "price",
    "sale_date",
)


class EncodedSales(NamedTuple):
    """Sales with hash codes in place of dimension columns, and the lookups from those codes to surrogate keys."""

    rows: DataFrame
    lookups: list[Lookup]

    def with_keys(self) -> DataFrame:
        """Add ``product_key`` and ``retailer_key`` to every row."""
        return look_up(self.rows, *self.lookups, spread_by="row_no")

    def without_repeats(self, *aggregates: Column) -> DataFrame:
        """Return deduplicated sales with both surrogate keys, the lowest ``row_no`` and the given aggregates."""
        return group_and_look_up(
            self.rows,
            ENCODED_FIELDS,
            [F.min("row_no").alias("row_no"), *aggregates],
            *self.lookups,
        )


def date_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per distinct sale date, with its calendar attributes."""
    return (
        sales.select("sale_date")
        .distinct()
        .withColumns(calendar_attributes("sale_date"))
    )


def split_star(sales: DataFrame) -> Star:
    """Split sales into distinct products, retailers and dates and one fact per sale, keeping the source ids."""
    sales = sales.withColumns(typed_values(sales))
    return Star(
        products=sales.select(*PRODUCT.identity).distinct().toDF(*PRODUCTS.columns),
        retailers=sales.select(*RETAILER.identity).distinct().toDF(*RETAILERS.columns),
        dates=date_dimension(sales),
        facts=sales.drop(*PRODUCT.attributes, *RETAILER.attributes),
    )


def _first_occurrences(sales: DataFrame, fields: Sequence[str]) -> DataFrame:
    return (
        coalesce_to_cores(sales).groupBy(*fields).agg(F.min("row_no").alias("row_no"))
    )


def _first_occurrences_per_field_set(
    sales: DataFrame, *field_sets: Sequence[str]
) -> list[DataFrame]:
    """Materialize :func:`_first_occurrences` for disjoint field sets in a single pass over the sales."""
    set_index = F.coalesce(
        *(
            F.when(F.grouping(fields[0]) == 0, index)
            for index, fields in enumerate(field_sets)
        )
    )
    grouped = coalesce_to_cores(sales).groupingSets(
        field_sets, *(name for fields in field_sets for name in fields)
    )
    first_seen = materialize(
        grouped.agg(F.min("row_no").alias("row_no"), set_index.alias("_set"))
    )
    return [
        first_seen.filter(F.col("_set") == index).select(*fields, "row_no")
        for index, fields in enumerate(field_sets)
    ]


def _assign_surrogate_keys(
    first_seen: DataFrame, dimension: Dimension, after: int = 0
) -> DataFrame:
    return number_rows(first_seen, dimension.key, ["row_no"], after).drop("row_no")


def keyed_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract the dimension's members from the sales, with surrogate keys 1..N in order of first occurrence."""
    return _assign_surrogate_keys(
        _first_occurrences(sales, dimension.identity), dimension
    )


def keyed_products_and_retailers(sales: DataFrame) -> list[DataFrame]:
    """Build :func:`keyed_members` for both dimensions concurrently."""
    return run_concurrently(
        sales.sparkSession,
        [partial(keyed_members, sales, dim) for dim in (PRODUCT, RETAILER)],
    )


def warehouse_dimensions(
    sales: DataFrame, products: DataFrame, retailers: DataFrame
) -> list[DataFrame]:
    """Build the three dimensions in the warehouse schema from the sales and their keyed members."""
    dimension_dfs = PRODUCT.to_stored(products), RETAILER.to_stored(retailers)
    return [*(df.drop("source_id") for df in dimension_dfs), date_dimension(sales)]


def number_sales(sales: DataFrame, after: int = 0) -> DataFrame:
    """Assign ``sale_key`` in feed order and materialize the sales. All downstream tables derive from this copy."""
    return number_rows(sales, "sale_key", ["row_no"], after)


def resolve_dimension_keys(
    sales: DataFrame, products: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Replace each sale's dimension attributes with ``product_key`` and ``retailer_key``.

    The join key consists of all feed columns in the dimension. Joining on the source id alone would
    duplicate the sales of a renamed product.
    """
    lookups = [
        Lookup(
            members,
            [name for name in members.columns if name != dimension.key],
            nulls_match=True,
        )
        for members, dimension in ((products, PRODUCT), (retailers, RETAILER))
    ]
    return look_up(sales, *lookups, spread_by="row_no").drop(
        *PRODUCT.attributes, *RETAILER.attributes
    )


def encode_sales(
    sales: DataFrame, products: DataFrame, retailers: DataFrame
) -> EncodedSales:
    """Hash the dimension columns to reduce shuffle size. Each sale must match exactly one member per dimension."""

    def build_code(dimension: Dimension, members: DataFrame) -> tuple[str, Column]:
        return dimension.code, collision_free_hash(
            members, [name for name in members.columns if name != dimension.key]
        )

    dimensions = (PRODUCT, products), (RETAILER, retailers)
    codes = dict(
        run_concurrently(
            sales.sparkSession, [partial(build_code, *args) for args in dimensions]
        )
    )
    lookups = [
        Lookup(df.select(codes[dim.code].alias(dim.code), dim.key), [dim.code])
        for dim, df in dimensions
    ]
    return EncodedSales(
        sales.withColumns(codes).drop(*PRODUCT.identity, *RETAILER.identity), lookups
    )


def number_facts(
    keyed_sales: DataFrame, *extra_cols: Column | str, after: int = 0
) -> DataFrame:
    """Select the fact columns and any ``extra_cols`` from the keyed sales, then apply :func:`number_sales`."""
    fact_cols = "row_no", PRODUCT.key, RETAILER.key, "sale_date", "quantity", "price"
    return number_sales(keyed_sales.select(*fact_cols, *extra_cols), after)


def _to_fact_table(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "sale_key", PRODUCT.key, RETAILER.key, "sale_date", "quantity", "price"
    ).toDF(*FACTS.columns)


def to_warehouse_star(
    numbered: DataFrame, products: DataFrame, retailers: DataFrame
) -> Star:
    """Build the four warehouse tables from the output of :func:`number_facts` and the keyed members."""
    return Star(
        *warehouse_dimensions(numbered, products, retailers), _to_fact_table(numbered)
    )


def star_without_repeats(valid_rows: DataFrame) -> LazyStar:
    """Deduplicate valid feed rows and build their :func:`keyed_star`.

    The input is rescanned rather than materialized, and sales are never shuffled with their dimension attributes.
    Duplicates do not affect the dimensions, so the sales are not shuffled until the facts are requested.
    """
    *first_seen, dates = _first_occurrences_per_field_set(
        valid_rows, PRODUCT.identity, RETAILER.identity, ["sale_date"]
    )
    key_tasks = [
        partial(_assign_surrogate_keys, *args)
        for args in zip(first_seen, (PRODUCT, RETAILER))
    ]
    members = run_concurrently(valid_rows.sparkSession, key_tasks)

    def build_facts() -> DataFrame:
        return _to_fact_table(
            number_facts(encode_sales(valid_rows, *members).without_repeats())
        )

    return LazyStar(*warehouse_dimensions(dates, *members), build_facts)


def keyed_star(sales: DataFrame) -> Star:
    """Build the warehouse star schema, replacing source ids with surrogate keys 1..N in feed order.

    Sales that have a ``sale_key`` are assumed to be numbered and materialized already.
    """
    numbered = (
        sales if "sale_key" in sales.columns else number_sales(sales.drop("sale_id"))
    )
    members = keyed_products_and_retailers(numbered)
    return Star(
        *warehouse_dimensions(numbered, *members),
        _to_fact_table(encode_sales(numbered, *members).with_keys()),
    )


def max_key(df: DataFrame, key: str) -> int:
    """Return the highest existing key, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def filter_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Deduplicate the incoming rows by key and keep those whose key is not in ``existing``."""
    return incoming.dropDuplicates([key]).join(existing, key, "left_anti")


def _extend_dimension(
    existing: DataFrame, sales: DataFrame, dimension: Dimension, after: int
) -> tuple[DataFrame, DataFrame]:
    """Return the new members to insert, and all members, existing and new, that the sales reference."""
    members = dimension.from_stored(existing)
    join_keys = [name for name in members.columns if name != dimension.key]
    incoming = materialize(_first_occurrences(sales, join_keys))
    # For a small delivery, Spark broadcasts the incoming members and avoids shuffling the existing dimension.
    matches = join_null_safe(members, incoming, join_keys, "left_semi")
    matched_members = materialize(
        matches.groupBy(*join_keys).agg(F.min(dimension.key).alias(dimension.key))
    )
    unmatched = join_null_safe(incoming, matched_members, join_keys, "left_anti")
    new_members = _assign_surrogate_keys(unmatched, dimension, after)
    return dimension.to_stored(new_members), matched_members.unionByName(new_members)


def build_star_increment(
    star: Star, sales: DataFrame, max_keys: Mapping[str, int]
) -> Star:
    """Build the rows to append to each table of an existing star schema. The sales are scanned several times.

    Sales match members on their attributes, and also on the source id if the dimension has a
    ``source_id`` column. If several members match, the lowest key is used. New keys are assigned in feed
    order after ``max_keys``, which maps each table name to its high-water mark.
    """
    dimension_tasks = [
        partial(
            _extend_dimension,
            existing,
            sales,
            dimension,
            max_keys[dimension.table.name],
        )
        for existing, dimension in (
            (star.products, PRODUCT),
            (star.retailers, RETAILER),
        )
    ]
    (new_products, products), (new_retailers, retailers) = run_concurrently(
        sales.sparkSession, dimension_tasks
    )
    numbered = number_facts(
        encode_sales(sales, products, retailers).with_keys(), after=max_keys[FACTS.name]
    )
    return Star(
        products=new_products,
        retailers=new_retailers,
        dates=filter_new_rows(date_dimension(numbered), star.dates, "sale_date"),
        facts=_to_fact_table(numbered),
    )
