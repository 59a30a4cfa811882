"""A balanced kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import concat_ranges, find_run_offsets


class Splits(NamedTuple):
    """The internal nodes of a complete binary tree in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Splits:
        """Build the tree by splitting each cell at the median of its widest axis."""
        axes, values, cells = [], [], [points]
        for _ in range(depth):
            child_cells = []
            for cell in cells:
                axes.append(np.ptp(cell, axis=0).argmax() if len(cell) else 0)
                values.append(np.median(cell[:, axes[-1]]) if len(cell) else 0.0)
                above_median = cell[:, axes[-1]] > values[-1]
                child_cells += [cell[~above_median], cell[above_median]]
            cells = child_cells
        return cls(np.array(axes, np.int64), np.array(values))

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf cell that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    points[np.arange(len(points)), self.axes[nodes]]
                    > self.values[nodes]
                )
            )
        return nodes - len(self.axes)

    def cells_within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the leaf cells whose squared distance from the point is at most ``squared_radius``."""
        nodes = np.zeros(1, np.int64)
        axis_distances = np.zeros((1, len(point)))
        for _ in range(len(self.axes).bit_length()):
            split_deltas = point[self.axes[nodes]] - self.values[nodes]
            far_axis_distances = axis_distances.copy()
            far_axis_distances[np.arange(len(nodes)), self.axes[nodes]] = (
                split_deltas**2
            )
            in_range = far_axis_distances.sum(axis=1) <= squared_radius
            near = 2 * nodes + 1 + (split_deltas > 0)
            far = 2 * nodes + 2 - (split_deltas > 0)
            nodes = np.concatenate([near, far[in_range]])
            axis_distances = np.vstack([axis_distances, far_axis_distances[in_range]])
        return nodes - len(self.axes)


class Leaves(NamedTuple):
    """Points sorted by leaf, with the offsets and bounding box of each leaf."""

    points: np.ndarray
    squared_lengths: np.ndarray
    offsets: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_ids: np.ndarray) -> Leaves:
        offsets = find_run_offsets(leaf_ids)
        bounds = (
            ufunc.reduceat(points, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        return cls(points, _squared_norms(points), offsets, *bounds)

    def nearest_first(
        self, query: np.ndarray, initial_batch_size: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield growing batches of point indices, nearest first, with a lower bound on the remaining squared distances.

        Leaves are visited in order of bounding-box distance, and a point is yielded once no unvisited leaf can
        contain a nearer one (Hjaltason and Samet, "Distance browsing in spatial databases", 1999).
        """
        box_distances = _squared_norms(np.clip(query, self.lows, self.highs) - query)
        unvisited = np.argsort(box_distances)
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0)
        leaves_per_step = 4
        batch_size = initial_batch_size
        while len(unvisited):
            leaves = unvisited[:leaves_per_step]
            unvisited = unvisited[leaves_per_step:]
            leaves_per_step = 8 * leaves_per_step
            lower_bound = box_distances[unvisited[0]] if len(unvisited) else np.inf
            new_candidates = concat_ranges(
                self.offsets[leaves], self.offsets[leaves + 1] - self.offsets[leaves]
            )
            candidates = np.concatenate([candidates, new_candidates])
            new_distances = (
                self.squared_lengths[new_candidates]
                + query @ query
                - self.points.take(new_candidates, axis=0) @ (2 * query)
            )
            distances = np.concatenate([distances, new_distances])

            within_bound = distances <= lower_bound
            ready = np.flatnonzero(within_bound)[np.argsort(distances[within_bound])]
            while len(ready):
                batch = ready[:batch_size]
                ready = ready[batch_size:]
                batch_size = min(4 * batch_size, max(initial_batch_size, 1024))
                yield candidates[batch], (
                    distances[ready[0]] if len(ready) else lower_bound
                )
            candidates = candidates[~within_bound]
            distances = distances[~within_bound]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
