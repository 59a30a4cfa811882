"""Schemas and constraints for the sales feed and the four warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(18, 4)

# Required CSV headers, mapped to feed field names.
CSV_HEADER = {
    "SaleID": "sale_id",
    "ProductID": "product_id",
    "ProductName": "product_name",
    "Brand": "brand",
    "Category": "category",
    "RetailerID": "retailer_id",
    "RetailerName": "retailer_name",
    "Channel": "channel",
    "Location": "location",
    "Quantity": "quantity",
    "Price": "price",
    "Date": "sale_date",
}
FEED_FIELDS = tuple(CSV_HEADER.values())
ID_FIELDS = ("sale_id", "product_id", "retailer_id")

# Sort key for feed rows: the row that sorts last is the latest version of a sale.
ARRIVAL_ORDER = ("received_at", "row_no")

FEED_SCHEMA = StructType(
    [StructField("row_no", LongType()), StructField("received_at", TimestampNTZType())]
    + [StructField(name, StringType()) for name in FEED_FIELDS]
)

# Schema of the twelve feed fields after cleaning.
_CLEANED_TYPES = {
    "quantity": IntegerType(),
    "price": PRICE_TYPE,
    "sale_date": DateType(),
}
SALE_SCHEMA = StructType(
    [StructField(name, _CLEANED_TYPES.get(name, StringType())) for name in FEED_FIELDS]
)


@dataclass(frozen=True)
class Field:
    """A warehouse column definition. ``max_length`` counts Unicode code points."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


PRODUCTS = Table(
    "product_dim",
    (
        Field("product_id", LongType()),
        Field("name", StringType(), required=True, max_length=255),
        Field("brand", StringType(), max_length=255),
        Field("category", StringType(), max_length=255),
    ),
)
RETAILERS = Table(
    "retailer_dim",
    (
        Field("retailer_id", LongType()),
        Field("name", StringType(), required=True, max_length=255),
        Field("channel", StringType(), max_length=50),
        Field("location", StringType(), max_length=255),
    ),
)
DATES = Table(
    "date_dim",
    (
        Field("sale_date", DateType()),
        Field("day", IntegerType(), required=True),
        Field("month", IntegerType(), required=True),
        Field("year", IntegerType(), required=True),
        Field("quarter", IntegerType(), required=True),
        Field("day_of_week", StringType(), required=True, max_length=9),
        Field("week_of_year", IntegerType(), required=True),
    ),
)
FACTS = Table(
    "sales_fact",
    (
        Field("sale_id", LongType()),
        Field("product_id", LongType()),
        Field("retailer_id", LongType()),
        Field("sale_date", DateType()),
        Field("quantity", IntegerType(), required=True),
        Field("price", PRICE_TYPE, required=True),
    ),
)

# The fact table references each dimension through a nullable foreign key named after its primary key.
DIMENSION_TABLES = (PRODUCTS, RETAILERS, DATES)
STAR_TABLES = (*DIMENSION_TABLES, FACTS)


class Star(NamedTuple):
    """The DataFrames of a star schema: three dimensions and the sales fact table."""

    products: DataFrame
    retailers: DataFrame
    dates: DataFrame
    facts: DataFrame

    @classmethod
    def of(cls, load_table: Callable[[Table], DataFrame]) -> Star:
        """Build a star schema by calling ``load_table`` for each table definition."""
        return cls(*map(load_table, STAR_TABLES))

    def tables(self) -> Iterator[tuple[Table, DataFrame]]:
        """Return ``(table, DataFrame)`` pairs for all tables, dimensions first."""
        return zip(STAR_TABLES, self)

    def dimensions(self) -> Iterator[tuple[Table, DataFrame]]:
        """Return ``(table, DataFrame)`` pairs for the dimensions only."""
        return zip(DIMENSION_TABLES, self)


@dataclass(frozen=True)
class LazyStar:
    """A star schema whose fact table is built on first access. Convert it with ``Star(*lazy_star)``."""

    products: DataFrame
    retailers: DataFrame
    dates: DataFrame
    build_facts: Callable[[], DataFrame]

    @cached_property
    def facts(self) -> DataFrame:
        return self.build_facts()

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.products, self.retailers, self.dates, self.facts))

    def tables(self) -> Iterator[tuple[Table, DataFrame]]:
        """Return ``(table, DataFrame)`` pairs for all tables, dimensions first."""
        return zip(STAR_TABLES, self)

    def dimensions(self) -> Iterator[tuple[Table, DataFrame]]:
        """Return ``(table, DataFrame)`` pairs for the dimensions without building the fact table."""
        return zip(DIMENSION_TABLES, (self.products, self.retailers, self.dates))
