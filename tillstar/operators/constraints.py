"""Spark jobs that check the warehouse's constraints, since Parquet tables don't enforce them."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import Lookup, look_up, union_all
from tillstar.operators.sieve import filter_possible_matches
from tillstar.schema import DATES, DIMENSION_TABLES, FACTS, STAR_TABLES, Star, Table

# Rule id for key constraints. Column rules are numbered from 0 within their table.
_KEY_RULE = -1


@functools.cache
def _column_rules(table: Table) -> tuple[tuple[str, str, Column], ...]:
    """Return the column name, rule name and never-null violation predicate of each column rule."""
    rules = []
    for field in table.fields:
        value = F.col(field.name)
        if field.required:
            rules.append((field.name, "not_null", value.isNull()))
        if field.max_length is not None:
            rules.append(
                (
                    field.name,
                    "max_length",
                    value.isNotNull() & (F.length(value) > field.max_length),
                )
            )
    return tuple(rules)


def violates_column_rule(table: Table) -> Column:
    """Return whether a row violates a not-null or maximum-length constraint."""
    return functools.reduce(
        operator.or_, (is_violated for _, _, is_violated in _column_rules(table))
    )


def column_violations(star: Star) -> DataFrame:
    """Count the ``violations`` of each column rule, including rules with none."""

    def count_violations(table: Table, df: DataFrame) -> DataFrame:
        counts = (
            F.struct(
                F.lit(table.name), F.lit(column), F.lit(rule), F.count_if(is_violated)
            )
            for column, rule, is_violated in _column_rules(table)
        )
        return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))

    counts_df = union_all(count_violations(table, df) for table, df in star.tables())
    return counts_df.toDF("table_name", "column_name", "rule", "violations")


def primary_key_violations(star: Star) -> DataFrame:
    """Return each table's null and duplicate primary keys, as strings, with their ``row_count``."""
    return union_all(
        df.groupBy(F.col(table.key).alias("key"))
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1 OR key IS NULL")
        .select(
            F.lit(table.name).alias("table_name"),
            F.col("key").cast("string").alias("key_value"),
            "row_count",
        )
        for table, df in star.tables()
    )


def foreign_key_violations(star: Star) -> DataFrame:
    """Return the foreign keys with no matching dimension row, as strings, with their ``fact_rows`` count.

    Both sides are reduced to distinct keys before the join.
    """
    return union_all(
        star.facts.filter(F.col(table.key).isNotNull())
        .groupBy(table.key)
        .agg(F.count("*").alias("fact_rows"))
        .join(dim_df.select(table.key).distinct(), table.key, "left_anti")
        .select(
            F.lit(table.key).alias("column_name"),
            F.col(table.key).cast("string").alias("key_value"),
            "fact_rows",
        )
        for table, dim_df in star.dimensions()
    )


@functools.cache
def _constraint_entries(table: Table) -> Column:
    """Explode a row into entries to aggregate: its primary key, its foreign keys and each column rule it violates."""

    def build_entry(
        target: Table, key: str | None, rule_id: int, row_count: int, ref_count: int
    ) -> Column:
        value = (
            F.lit(None)
            if key is None
            else F.unix_date(key) if target is DATES else F.col(key)
        )
        values = (
            F.lit(STAR_TABLES.index(target)),
            F.lit(rule_id),
            value.cast("bigint"),
            F.lit(row_count),
            F.lit(ref_count),
        )
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("table", "rule", "key", "rows", "refs"))
            )
        )

    entries = [build_entry(table, table.key, _KEY_RULE, 1, 0)]
    for dimension in DIMENSION_TABLES if table is FACTS else ():
        entries.append(
            F.when(
                F.isnotnull(dimension.key),
                build_entry(dimension, dimension.key, _KEY_RULE, 0, 1),
            )
        )
    for rule_id, (_, _, is_violated) in enumerate(_column_rules(table)):
        entries.append(F.when(is_violated, build_entry(table, None, rule_id, 1, 0)))
    return F.inline(F.array(*entries))


def _filter_suspect_blocks(entries_df: DataFrame) -> DataFrame:
    """Keep the entries in blocks of 64 consecutive keys that have a violation, allowing a few false positives.

    Each block is aggregated into two bitmaps. It is valid if and only if it has as many distinct keys as rows and
    contains every referenced key. Null keys and column rule violations go in the null block.
    """
    group_cols = ["table", "rule", "block"]
    block_entries_df = entries_df.withColumn("block", F.shiftright("key", 6))
    bit = F.expr("shiftleft(1L, int(key & 63))")
    invalid_blocks_df = (
        block_entries_df.groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("rows"),
            F.bit_or(bit * F.col("rows")).alias("held"),
            F.bit_or(bit).alias("seen"),
        )
        .filter("block IS NULL OR rows != bit_count(held) OR held != seen")
    )
    return filter_possible_matches(block_entries_df, invalid_blocks_df, group_cols)


def constraint_violations(star: Star) -> DataFrame:
    """Return one row per violated constraint, with the number of violating rows.

    Primary and foreign keys are compared through aggregation: first per block, then per key in blocks that have
    a violation. Only the per-key step requires a second scan of the tables.
    """
    entries_df = union_all(
        df.select(_constraint_entries(table)) for table, df in star.tables()
    ).filter("rule IS NOT NULL")
    counts_df = (
        _filter_suspect_blocks(entries_df)
        .groupBy("table", "rule", "key")
        .agg(F.sum("rows").alias("rows"), F.sum("refs").alias("refs"))
        .filter("key IS NULL OR rows != 1")
        .groupBy("table", "rule", F.expr("rows = 0 AS orphans"))
        .agg(F.expr("sum(if(rows = 0, refs, rows)) AS violations"))
    )
    table_name = F.lit([table.name for table in STAR_TABLES])[F.col("table")]
    key = F.lit([table.key for table in STAR_TABLES])[F.col("table")]
    rules = F.lit(
        [
            [[column, rule] for column, rule, _ in _column_rules(table)]
            for table in STAR_TABLES
        ]
    )
    column_rule = F.get(rules[F.col("table")], "rule")
    is_orphan = F.col("orphans")
    return counts_df.select(
        F.when(is_orphan, FACTS.name).otherwise(table_name).alias("table_name"),
        F.when(is_orphan, key).otherwise(column_rule[0]).alias("column_name"),
        F.when(is_orphan, "foreign_key")
        .otherwise(F.nvl(column_rule[1], F.lit("primary_key")))
        .alias("rule"),
        "violations",
    )


def mark_orphans(star: Star) -> DataFrame:
    """Return the facts with an ``orphan`` flag, true if any non-null foreign key has no matching dimension row."""
    match_flags = {table.key: f"_has_{table.key}" for table, _ in star.dimensions()}
    lookups = (
        Lookup(
            df.select(table.key)
            .distinct()
            .withColumn(match_flags[table.key], F.lit(True)),
            [table.key],
            "left",
        )
        for table, df in star.dimensions()
    )
    orphan_conditions = (
        F.col(key).isNotNull() & F.col(flag).isNull()
        for key, flag in match_flags.items()
    )
    facts_df = look_up(star.facts, *lookups, spread_by=F.struct(*FACTS.columns))
    return facts_df.withColumn(
        "orphan", functools.reduce(operator.or_, orphan_conditions)
    ).drop(*match_flags.values())


def bad_row_counts(star: Star) -> DataFrame:
    """Count total rows (``offered_rows``) and ``bad_rows`` per table. A row with multiple violations counts once."""

    def count_bad_rows(table: Table, df: DataFrame) -> DataFrame:
        is_invalid = violates_column_rule(table)
        row_count = F.lit(1)
        if table is FACTS:
            df = mark_orphans(star._replace(facts=df.groupBy(*FACTS.columns).count()))
            is_invalid = is_invalid | F.col("orphan")
            row_count = F.col("count")
        key_counts_df = df.groupBy(F.col(table.key).alias("key")).agg(
            F.sum(row_count).alias("offered"),
            F.sum(F.when(is_invalid, row_count)).alias("bad"),
        )
        return key_counts_df.selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(offered), 0) AS offered_rows",
            "coalesce(sum(if(key IS NULL OR offered > 1, offered, bad)), 0) AS bad_rows",
        )

    return union_all(count_bad_rows(table, df) for table, df in star.tables())
