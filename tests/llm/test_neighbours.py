"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import VECTOR_SCHEMA, make_docs, write_corpus
from tests.support import rows_of
from tillstar.llm.jobs import nearest_neighbours
from tillstar.llm.kdtree import Leaves, Splits
from tillstar.llm.neighbours import build_index
from tillstar.llm.projections import Projection, VectorShard, chi_square_quantile


def brute_force_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k]


def make_clustered_vectors(rng, count, dim):
    return rng.normal(size=(40, dim))[rng.integers(40, size=count)] + 0.2 * rng.normal(
        size=(count, dim)
    )


def test_chi_square_quantiles_match_known_values():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.95, 12), (0.5, 2))
    ]
    assert quantiles == pytest.approx([3.8415, 21.0261, 2 * math.log(2)], abs=1e-4)


def test_kdtree_returns_all_points_by_ascending_distance():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(700, 3)), 3, axis=0)
    query = rng.normal(size=3)
    splits = Splits.fit(points, 6)
    points = points[np.argsort(splits.cells_of(points))]
    distances = ((points - query) ** 2).sum(axis=1)

    batches, bounds = zip(
        *Leaves.of(points, splits.cells_of(points)).nearest_first(query, 5)
    )
    assert sorted(np.concatenate(batches)) == list(range(len(points)))
    assert distances[np.concatenate(batches)] == pytest.approx(np.sort(distances))
    assert all(
        bound <= distances[next_batch].min() + 1e-12
        for bound, next_batch in zip(bounds, batches[1:])
    )
    candidate_cells = set(splits.cells_within(query, 0.5))
    assert (
        set(splits.cells_of(points[distances <= 0.5])) <= candidate_cells
        and len(candidate_cells) < 32
    )


@pytest.mark.parametrize(
    ("shape", "most_verified"),
    [("sphere", 0.9), ("clusters", 0.1), ("uneven lengths", 1.0), ("one giant", 1.0)],
)
def test_early_termination_preserves_recall_and_prunes_candidates(shape, most_verified):
    rng = np.random.default_rng(1)
    vectors = (
        make_clustered_vectors(rng, 8000, 48)
        if shape == "clusters"
        else rng.normal(size=(8000, 48))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(size=(8000, 1)) if shape == "uneven lengths" else 1
    vectors[-1] *= 1e30 if shape == "one giant" else 1
    projection = Projection.draw(48, np.linalg.norm(vectors, axis=1).max(), 12, seed=0)
    points = projection.of_indexed(vectors)
    leaf_ids = Splits.fit(points, 7).cells_of(points)
    order = np.argsort(leaf_ids)
    shard = VectorShard.of(
        order, vectors[order], Leaves.of(points[order], leaf_ids[order])
    )

    quantile = chi_square_quantile(0.97, 12)
    results = [
        shard.search(projection.probe(query_id, vectors[query_id], quantile), 20)
        for query_id in range(60)
    ]
    hits = [
        len(set(result.vec_ids) & set(brute_force_neighbours(vectors, query_id, 20)))
        for query_id, result in enumerate(results)
    ]
    assert np.mean(hits) >= 0.95 * 20
    assert np.mean([result.verified for result in results]) <= most_verified * 8000


def test_recall_across_cells_with_many_duplicate_vectors(spark, as_if_large):
    vectors = (
        make_clustered_vectors(np.random.default_rng(2), 1500, 16)
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = 3 * vectors[0].astype(np.float32)
    vectors_df = make_docs(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, values_per_part=16 * 100)
    sizes = [
        size for *_, size in rows_of(index.vectors.groupBy("cell", "part").count())
    ]
    assert sum(sizes) == 1500 and max(sizes) < 200

    result_pdf = (
        index.search(vectors_df.where("vec_id % 20 = 0"), 10, queries_per_task=30)
        .toPandas()
        .sort_values("rank")
    )
    assert list(result_pdf["score"]) == pytest.approx(
        (vectors[result_pdf["query_id"]] * vectors[result_pdf["vec_id"]]).sum(axis=1)
    )
    neighbours = result_pdf.groupby("query_id")["vec_id"].agg(list)
    assert len(neighbours) == 75 and neighbours[60] == list(range(0, 30, 3))
    assert (
        np.mean(
            [
                len(set(ids) & set(brute_force_neighbours(vectors, query_id, 10)))
                for query_id, ids in neighbours.items()
            ]
        )
        >= 9.5
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (-20, [-1.0]),
        (None, [9.0, 9.0]),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=[*valid_vector_rows, *zip(range(20, 200, 20), invalid_vectors)],
    )
    assert rows_of(nearest_neighbours(spark, corpus_dir)) == [
        *[(-20, 1, 0, -1.0), (-20, 2, 2, -2.0), (-20, 3, 3, -2.0)],
        *[(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, -20, -1.0)],
    ]
