"""Approximate nearest neighbour search by inner product, using a distributed kd-tree over projected vectors.

The top-level tree is fitted to a bounded sample and partitions the projected space into *cells*. Each vector is
assigned to a cell. Oversized cells, such as those with many identical vectors, are hash-partitioned into *parts*
of bounded size, each with its own subtree. A query first searches one part of its home cell, and the resulting
score bound prunes the rest of the search. See :mod:`tillstar.llm.projections` for the search algorithm.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import make_list_array
from tillstar.llm.kdtree import Leaves, Splits
from tillstar.llm.projections import (
    Projection,
    VectorShard,
    as_matrix,
    chi_square_quantile,
)
from tillstar.llm.steps import store
from tillstar.operators.joins import repartition_for_fanout

# At most 2^12 cells, which bounds the size of the top-level tree and of every table with one row per cell.
_MAX_TOP_TREE_DEPTH = 12
_POINTS_PER_LEAF = 64
_TASK_KEYS = ("cell", "part", "block")


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for indexing or querying.

    Drops null ids and vectors that are null, empty, all zero or contain a null or non-finite component.
    Deduplicates by id, keeping the vector that sorts first.
    """
    is_valid = (
        "vec_id IS NOT NULL AND exists(embedding, value -> value != 0) "
        "AND forall(embedding, value -> abs(value) < double('infinity'))"
    )
    valid_vectors = df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclasses.dataclass(frozen=True)
class NeighbourIndex:
    """A distributed nearest neighbour index.

    Holds the vectors with their ``cell``, ``part`` and ``leaf``, the number of ``parts`` per cell, and the
    projection and top-level tree used to route queries.
    """

    vectors: DataFrame
    cells: DataFrame
    projection: Projection
    top: Splits

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.97,
        queries_per_task: int = 512,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each valid query's top ``k`` vectors.

        Each true neighbour is found with probability at least ``confidence``. A query's own id is excluded, and
        ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned. Vectors of different
        lengths are compared as if zero-padded.
        """
        projection, top = self.projection, self.top
        quantile = chi_square_quantile(confidence, projection.directions.shape[1])

        def find_home_cells(vectors: pa.Array) -> pa.Array:
            points = [
                projection.probe(0, vector, quantile).point
                for vector in as_matrix(vectors, projection.width)
            ]
            return pa.array(top.cells_of(np.array(points)))

        def route_queries(vectors: pa.Array, scores: pa.Array) -> pa.Array:
            probes = (
                projection.probe(0, vector, quantile)
                for vector in as_matrix(vectors, projection.width)
            )
            cells = [
                top.cells_within(p.point, p.reach(score))
                for p, score in zip(probes, scores.to_numpy())
            ]
            return make_list_array(
                np.array([len(cell_ids) for cell_ids in cells]), np.concatenate(cells)
            )

        assigned = store(
            filter_valid_vectors(queries)
            .withColumn("cell", F.arrow_udf(find_home_cells, "bigint")("embedding"))
            .join(F.broadcast(self.cells), "cell", "left")
            .selectExpr(
                "vec_id AS query_id",
                "embedding",
                "cell",
                "pmod(xxhash64(vec_id), nvl(parts, 1)) AS part",
            )
        )
        unbounded = F.lit(-math.inf)
        initial_hits = store(
            self._visit(
                assigned.withColumn("least_score", unbounded),
                k,
                quantile,
                queries_per_task,
            )
        )

        bounded = assigned.join(
            initial_hits.filter(F.col("rank") == k), "query_id", "left"
        ).select(
            "query_id",
            "embedding",
            F.struct("cell", "part").alias("home"),
            F.nvl("score", unbounded).alias("score"),
        )
        routed = store(
            bounded.withColumn(
                "cells",
                F.arrow_udf(route_queries, "array<bigint>")("embedding", "score"),
            )
        )
        query_parts = (
            routed.withColumn("cell", F.explode("cells"))
            .join(F.broadcast(self.cells), "cell")
            .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
            .filter("struct(cell, part) != home")
            .selectExpr("query_id", "embedding", "cell", "part", "score AS least_score")
        )
        return _select_top_k(
            initial_hits.unionByName(
                self._visit(query_parts, k, quantile, queries_per_task)
            ),
            k,
        )

    def _visit(
        self, queries: DataFrame, k: int, quantile: float, queries_per_task: int
    ) -> DataFrame:
        """Search each part for the queries routed to it, in blocks so that both inputs of a task stay bounded."""
        projection = self.projection

        def search_block(shard_rows: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_block(shard_rows, query_block, projection, k, quantile)

        blocks = F.broadcast(
            queries.groupBy("cell", "part")
            .count()
            .groupBy("cell")
            .agg(F.ceil(F.max("count") / queries_per_task).alias("blocks"))
        )
        replicas = self.vectors.join(blocks, "cell").withColumn(
            "block", F.explode(F.expr("sequence(0, blocks - 1)"))
        )
        salted = queries.join(blocks, "cell").withColumn(
            "block", F.expr("pmod(xxhash64(query_id, cell), blocks)")
        )
        grouped = [
            repartition_for_fanout(df.drop("blocks"), *_TASK_KEYS).groupBy(*_TASK_KEYS)
            for df in (replicas, salted)
        ]
        hits = (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
        )
        return _select_top_k(hits, k)


def build_index(
    df: DataFrame,
    dimensions: int = 12,
    values_per_part: int = 1 << 20,
    sample_size: int = 50_000,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an index of all vectors that pass :func:`filter_valid_vectors`.

    Vectors are indexed by a projection to ``dimensions`` and stored in parts of about ``values_per_part`` values.
    Only the top-level tree is fitted to a sample, of at most ``sample_size`` projected points. Searching an empty
    index returns no results.
    """
    vectors = store(filter_valid_vectors(df))
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (total, value) -> total + double(value) * value))"
    )
    count, width, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    projection = Projection.draw(width or 1, max_norm or 1.0, dimensions, seed)
    rows_per_part = max(1, values_per_part // projection.width)

    def project(batch: pa.Array) -> pa.Array:
        points = projection.of_indexed(as_matrix(batch, projection.width))
        return make_list_array(np.full(len(points), dimensions), points.ravel())

    sample = vectors.filter(_hash_bucket(max(count, 1), seed) < sample_size)
    points = (
        sample.select(F.arrow_udf(project, "array<double>")("embedding"))
        .limit(sample_size)
        .toArrow()
    )
    top = Splits.fit(
        as_matrix(points[0].combine_chunks(), dimensions),
        min(_tree_depth(count, rows_per_part), _MAX_TOP_TREE_DEPTH),
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(
            top.cells_of(projection.of_indexed(as_matrix(batch, projection.width)))
        )

    def build_subtree(part: pa.Table) -> pa.Table:
        part_points = projection.of_indexed(
            as_matrix(part["embedding"].combine_chunks(), projection.width)
        )
        splits = Splits.fit(part_points, _tree_depth(len(part), _POINTS_PER_LEAF))
        return part.append_column("leaf", [splits.cells_of(part_points)])

    with_cell = vectors.withColumn(
        "cell", F.arrow_udf(assign_cells, "bigint")("embedding")
    )
    cells = store(
        with_cell.groupBy("cell").agg(
            F.ceil(F.count("*") / (1.25 * rows_per_part)).alias("parts")
        )
    )
    with_part = (
        with_cell.join(F.broadcast(cells), "cell")
        .withColumn("part", _hash_bucket("parts", seed + 1))
        .drop("parts")
    )
    schema = f"{with_part.schema.toDDL()}, leaf bigint"
    indexed = store(
        repartition_for_fanout(with_part, "cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(build_subtree, schema)
    )
    return NeighbourIndex(indexed, cells, projection, top)


def _hash_bucket(num_buckets: int | str, seed: int) -> Column:
    return F.expr(f"pmod(xxhash64({seed}, vec_id), {num_buckets})")


def _tree_depth(num_points: int, points_per_cell: int) -> int:
    return (max(num_points - 1, 0) // points_per_cell).bit_length()


def _search_block(
    rows: pa.Table, block: pa.Table, projection: Projection, k: int, quantile: float
) -> pa.Table:
    rows = rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(rows) and len(block):
        vectors, queries = (
            as_matrix(table["embedding"].combine_chunks(), projection.width)
            for table in (rows, block)
        )
        leaves = Leaves.of(projection.of_indexed(vectors), rows["leaf"].to_numpy())
        shard = VectorShard.of(rows["vec_id"].to_numpy(), vectors, leaves)
        for query_id, query, min_score in zip(
            block["query_id"].to_numpy(), queries, block["least_score"].to_numpy()
        ):
            hits = shard.search(
                projection.probe(query_id, query, quantile), k, min_score
            )
            results.append(
                (np.full(len(hits.vec_ids), query_id), hits.vec_ids, hits.scores)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
