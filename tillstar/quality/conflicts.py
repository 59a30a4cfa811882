"""Detect conflicts between valid sales and impute missing attributes from other sales."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.concurrency import run_concurrently
from tillstar.functions.money import total_sales
from tillstar.operators.joins import Lookup, look_up
from tillstar.operators.picking import most_frequent
from tillstar.operators.star import PRODUCT, RETAILER
from tillstar.schema import FACTS
from tillstar.scratch import materialize

# Nullable attributes that can be imputed, keyed by their dimension's source ID column.
FILLABLE_ATTRIBUTES = {
    "product_id": ("brand", "category"),
    "retailer_id": ("channel", "location"),
}


def conflicting_sale_ids(sales: DataFrame) -> DataFrame:
    """Find sale IDs shared by multiple distinct valid sales, which would be loaded more than once.

    Nearly all IDs are unique, so a plain count filters those out before the more expensive distinct counts.
    """
    sales = materialize(sales.select("row_no", *FACTS.columns))
    duplicate_ids = materialize(
        sales.groupBy("sale_id").count().filter("count > 1").select("sale_id")
    )
    return (
        look_up(sales, Lookup(duplicate_ids, ["sale_id"]), spread_by="row_no")
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct("retailer_id").alias("retailer_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            total_sales(),
        )
    )


def _unpivot_attributes(
    sales: DataFrame, attributes: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Unpivot to one ``(attribute, source_id, value)`` row per sale and attribute, dropping null and empty values."""
    attribute_structs = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(source_id).alias("source_id"),
            F.col(name).alias("value"),
        )
        for source_id, names in attributes.items()
        for name in names
    )
    return sales.select(F.inline(F.array(*attribute_structs))).filter("value != ''")


def dimension_conflicts(sales: DataFrame) -> DataFrame:
    """Find attributes with conflicting values for the same product or outlet, and report the most frequent value."""
    unpivoted = _unpivot_attributes(
        sales,
        {
            dimension.source_id: dimension.attributes
            for dimension in (PRODUCT, RETAILER)
        },
    )
    aggregates = F.count("*").alias("value_count"), F.sum("rows").alias("filled_rows")
    return most_frequent(
        unpivoted, ["attribute", "source_id"], "value", *aggregates
    ).filter("value_count > 1")


def _most_frequent_values_lookup(
    sales: DataFrame, source_id: str, attributes: tuple[str, ...]
) -> Lookup:
    modes = most_frequent(
        _unpivot_attributes(sales, {source_id: attributes}),
        ["attribute", "source_id"],
        "value",
    )
    pivoted_modes = modes.groupBy(F.col("source_id").alias(source_id)).agg(
        *(
            F.max(F.when(F.col("attribute") == name, F.col("top_value"))).alias(
                f"usual_{name}"
            )
            for name in attributes
        )
    )
    return Lookup(materialize(pivoted_modes), [source_id], "left")


def fill_missing_attributes(sales: DataFrame) -> DataFrame:
    """Fill each null attribute with the most frequent value for the same product or outlet.

    ``filled_fields`` counts the imputed values in each row.
    """
    sales = materialize(sales)
    lookups = run_concurrently(
        sales.sparkSession,
        [
            partial(_most_frequent_values_lookup, sales, *entry)
            for entry in FILLABLE_ATTRIBUTES.items()
        ],
    )
    mode_columns = {
        name: F.col(f"usual_{name}")
        for names in FILLABLE_ATTRIBUTES.values()
        for name in names
    }
    filled_fields = sum(
        (F.col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in mode_columns.items()
    )
    return (
        look_up(sales, *lookups, spread_by="row_no")
        .withColumn("filled_fields", filled_fields)
        .withColumns(
            {name: F.coalesce(name, value) for name, value in mode_columns.items()}
        )
        .select(*sales.columns, "filled_fields")
    )
