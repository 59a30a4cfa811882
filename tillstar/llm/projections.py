"""Maximum inner product search over one shard of vectors, using a low-dimensional stable random projection.

Augmenting the vectors with one extra coordinate gives them all the same norm, which reduces the problem to
nearest-neighbour search. A Gaussian projection to ``m`` dimensions multiplies a squared distance by a chi-square
variable with ``m`` degrees of freedom. Candidates are therefore verified in order of projected distance, stopping
once a vector as near as the worst result is unlikely to project any farther (Sun et al., "SRS", 2014).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.kdtree import Leaves

# Added to squared distances so that rounding error never excludes exact duplicates of the query vector.
_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute a chi-square quantile by bisection on the power series of the CDF."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to ``width`` components."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


class Projection(NamedTuple):
    """A Gaussian projection matrix, with a last row for the extra coordinate, and the largest indexed vector norm."""

    directions: np.ndarray
    longest: float

    @classmethod
    def draw(
        cls, width: int, max_norm: float, dimensions: int, seed: int
    ) -> Projection:
        directions = np.random.default_rng(seed).standard_normal(
            (width + 1, dimensions)
        )
        # All low-norm vectors share the extra coordinate, so an unusually large draw for it would hurt many queries.
        directions[-1] *= math.sqrt(dimensions) / np.linalg.norm(directions[-1])
        return cls(directions, max_norm)

    @property
    def width(self) -> int:
        return len(self.directions) - 1

    def of_indexed(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def probe(self, vec_id: int, vector: np.ndarray, quantile: float) -> ProjectedQuery:
        norm = float(np.linalg.norm(vector)) or 1.0
        return ProjectedQuery(
            vec_id,
            vector,
            vector / norm @ self.directions[:-1],
            norm * self.longest,
            quantile,
        )


class ProjectedQuery(NamedTuple):
    """A query with its projected point, an upper bound on its score, and the quantile for early termination."""

    vec_id: int
    vector: np.ndarray
    point: np.ndarray
    highest_score: float
    quantile: float

    def reach(self, score: float) -> float:
        """Return the squared projected radius that is likely to contain a vector scoring at least ``score``."""
        return self.quantile * (
            2 - 2 * score / self.highest_score + _ROUNDING_TOLERANCE
        )


class SearchResult(NamedTuple):
    """The top matches for a query in descending score order, and the number of candidates verified."""

    vec_ids: np.ndarray
    scores: np.ndarray
    verified: int


class VectorShard(NamedTuple):
    """Vectors and their ids, ordered by the k-d tree leaves that contain their projections.

    ``rough`` is a float32 copy divided by ``scale``, used to prune most candidates at half the cost.
    """

    vec_ids: np.ndarray
    vectors: np.ndarray
    leaves: Leaves
    rough: np.ndarray
    scale: float

    @classmethod
    def of(
        cls, vec_ids: np.ndarray, vectors: np.ndarray, leaves: Leaves
    ) -> VectorShard:
        scale = float(np.linalg.norm(vectors, axis=1).max()) or 1.0
        return cls(
            vec_ids, vectors, leaves, (vectors / scale).astype(np.float32), scale
        )

    def search(
        self, query: ProjectedQuery, k: int, min_score: float = -math.inf
    ) -> SearchResult:
        """Return the top ``k`` vectors that score at least ``min_score``, excluding the query's own id."""
        norm = float(np.linalg.norm(query.vector)) or 1.0
        unit_query = (query.vector / norm).astype(np.float32)
        error_bound = (len(unit_query) + 4) * float(np.finfo(np.float32).eps)
        vec_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        num_verified = 0
        for rows, min_remaining_distance in self.leaves.nearest_first(
            query.point, 2 * k
        ):
            num_verified += len(rows)
            rows = rows[
                self.rough.take(rows, axis=0) @ unit_query
                >= min_score / (norm * self.scale) - error_bound
            ]
            rows = rows[self.vec_ids[rows] != query.vec_id]
            if len(rows):
                # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
                exact_scores = np.einsum(
                    "ij,j->i", self.vectors.take(rows, axis=0), query.vector
                )
                vec_ids = np.concatenate([vec_ids, self.vec_ids[rows]])
                scores = np.concatenate([scores, exact_scores])
                top_indices = np.lexsort((vec_ids, -scores))[:k]
                top_indices = top_indices[scores[top_indices] >= min_score]
                vec_ids = vec_ids[top_indices]
                scores = scores[top_indices]
                min_score = scores[-1] if len(scores) == k else min_score
            if min_remaining_distance > query.reach(min_score):
                break
        return SearchResult(vec_ids, scores, num_verified)
