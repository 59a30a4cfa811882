"""Revenue expressions in exact decimal arithmetic, so that sums and ties don't depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def line_amount() -> Column:
    """Return the revenue of one sale: unit price times quantity."""
    return F.col("price") * F.col("quantity")


def total_sales() -> Column:
    """Sum the revenue of a group of sales."""
    return F.sum(line_amount()).alias("total_sales")


def total_quantity() -> Column:
    """Sum the units of a group of sales."""
    return F.sum("quantity").alias("total_quantity")


def sale_count() -> Column:
    """Count the sales in a group."""
    return F.count("*").alias("sale_count")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide one column by another, returning null if the denominator is zero.

    The division uses doubles because Spark keeps only six decimal places when dividing high-precision decimals.
    """
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for presentation. Apply only after all arithmetic and sorting."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
