"""Tests that loads limit shuffle volume without changing their results."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import day, make_feed, make_star, rows_of, collect_sorted_values
from tillstar.operators.cleaning import filter_valid_rows, valid_sales
from tillstar.operators.constraints import constraint_violations
from tillstar.operators.star import (
    keyed_products_and_retailers,
    keyed_star,
    star_without_repeats,
)
from tillstar.schema import Star
from tillstar.warehouse import loads

# With AQE enabled, completed shuffles are not visible to :func:`count_shuffled_rows`.
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": False}


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the records written by shuffles that include the column."""

    def count_in_subtree(node) -> int:
        is_matching_exchange = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("build", [star_without_repeats, keyed_products_and_retailers])
def test_dimension_shuffle_volume_does_not_grow_with_input_partitions(
    spark, configure, monkeypatch, build
):
    configure(AQE_DISABLED_CONF)
    cores = spark.sparkContext.defaultParallelism
    shuffle_counts = []
    original_write = DataFrameWriter.parquet
    sale_columns = {
        name: F.lit(value)
        for name, value in make_feed(spark, {}).first().asDict().items()
    }
    sale_columns |= {
        "row_no": F.col("id"),
        "product_name": F.expr("concat('Kettle ', id % 20)"),
    }

    def count_and_write(writer, path):
        shuffle_counts[-1].append(count_shuffled_rows(writer._df, "product_name"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    for num_partitions in (cores, 5 * cores):
        shuffle_counts.append([])
        build(
            filter_valid_rows(
                spark.range(0, 100 * cores, 1, num_partitions)
                .withColumns(sale_columns)
                .drop("id")
            )
        )
    assert sum(shuffle_counts[0]) == sum(shuffle_counts[1]) > 0


def test_dimensions_built_before_facts_match_valid_sales(spark, as_if_large):
    null_attributes = dict.fromkeys(
        ["product_name", "brand", "category", "retailer_name", "channel", "location"]
    )
    invalid_sale = {"product_name": "Lamp", "sale_date": "2023-03-01", "quantity": "0"}
    feed_df = make_feed(
        spark,
        invalid_sale,
        null_attributes,
        {},
        {"price": "$15"},
        {"sale_date": "2023-02-01"},
        null_attributes,
    )
    star = Star(*loads.star_of_feed(feed_df))
    assert collect_sorted_values(star.dates, "sale_date") == [
        day("2023-01-15"),
        day("2023-02-01"),
    ]
    assert list(map(rows_of, star)) == list(
        map(rows_of, keyed_star(valid_sales(feed_df)))
    )


def test_constraint_check_on_valid_data_does_not_shuffle_every_fact_row(
    spark, configure
):
    configure(AQE_DISABLED_CONF)
    star = make_star(
        spark, products=[(1, "Kettle", None, None)], facts=[(1, 1, None, None, 1, 15)]
    )
    facts_df = (
        spark.range(0, 6400, 1, 2)
        .toDF("sale_id")
        .crossJoin(F.broadcast(star.facts.drop("sale_id")))
    )
    violations_df = constraint_violations(star._replace(facts=facts_df))
    assert 0 < count_shuffled_rows(violations_df, "rule") < 200
    assert violations_df.isEmpty()


def test_violation_counts_are_exact_for_adjacent_keys(spark, as_if_large):
    keys = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    orphan_keys = [-(2**63) + 1, -2, 127, 127, 128]
    sale_ids = [*keys, 63, -1, -1, None, 1]
    star = make_star(
        spark,
        products=[(key, "Kettle", None, None) for key in (*keys, 2**63 - 1)],
        facts=[
            (sale_id, key, None, None, 1, 15)
            for sale_id, key in zip(sale_ids, keys + orphan_keys, strict=True)
        ],
    )
    assert set(rows_of(constraint_violations(star))) == {
        ("product_dim", None, "primary_key", 2),
        ("sales_fact", None, "primary_key", 6),
        ("sales_fact", "product_id", "foreign_key", 5),
    }
