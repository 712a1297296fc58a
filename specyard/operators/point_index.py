"""In-memory k-d tree for nearest-neighbour search within a single Spark task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa

Points = pa.Table | pa.RecordBatch


def pad_search_radius(distances: np.ndarray) -> np.ndarray:
    """Return search radii that cover all points at these distances, including ties, despite floating-point error."""
    return distances * (1 + 1e-9)


@dataclass(frozen=True)
class KDTreeNode:
    """A k-d tree node: a numbered leaf with ``rows``, or two children (``halves``) split at ``cut`` on ``axis``."""

    rows: np.ndarray | None = None
    number: int = -1
    halves: tuple[Self, Self] | None = None
    axis: int = 0
    cut: float = 0.0

    @classmethod
    def split(
        cls,
        coords: np.ndarray,
        rows: np.ndarray,
        leaf_size: int,
        leaf_ids: Iterator[int],
    ) -> Self:
        node_coords = coords[rows]
        if len(rows) <= leaf_size or (node_coords == node_coords[0]).all():
            return cls(rows, next(leaf_ids))
        axis = int((node_coords - node_coords[0]).std(axis=0).argmax())
        unique_values, counts = np.unique(node_coords[:, axis], return_counts=True)
        median_index = np.abs(counts.cumsum()[:-1] - len(rows) / 2).argmin()
        lower, upper = unique_values[median_index : median_index + 2]
        split_value = min((lower + upper) / 2, np.nextafter(upper, lower))
        is_left = node_coords[:, axis] <= split_value
        children = cls.split(coords, rows[is_left], leaf_size, leaf_ids), cls.split(
            coords, rows[~is_left], leaf_size, leaf_ids
        )
        return cls(halves=children, axis=axis, cut=split_value)

    def leaves(
        self, coords: np.ndarray, radii: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[Self, np.ndarray]]:
        """Yield each leaf with the ``rows`` whose search radius overlaps it. ``radii`` may shrink during traversal."""
        if len(rows) and self.halves is None:
            yield self, rows
        elif len(rows):
            offsets = coords[rows, self.axis] - self.cut
            yield from self.halves[0].leaves(
                coords, radii, rows[offsets <= radii[rows]]
            )
            yield from self.halves[1].leaves(
                coords, radii, rows[-offsets < radii[rows]]
            )


class PointIndex:
    """A k-d tree index over candidate points with ``id``, ``owner`` and the coordinate columns in ``axes``."""

    def __init__(self, candidates: Points, axes: Sequence[str], leaf_size: int = 96):
        self._axes = axes
        self._places = self._places_of(candidates)
        self._ids = candidates["id"].to_numpy()
        self._owners = candidates["owner"].to_numpy()
        self._root = KDTreeNode.split(
            self._places, np.arange(len(candidates)), leaf_size, count()
        )

    def _places_of(self, points: Points) -> np.ndarray:
        return np.column_stack([points[axis].to_numpy() for axis in self._axes])

    def leaves(
        self, points: Points, radii: np.ndarray | None = None
    ) -> Iterator[tuple[KDTreeNode, np.ndarray]]:
        """Yield each leaf with the row indices of the points inside it, or within ``radii`` of it if given."""
        radii = np.zeros(len(points)) if radii is None else radii
        return self._root.leaves(self._places_of(points), radii, np.arange(len(points)))

    def nearest(
        self, points: Points, k: int, max_distance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and ids of each point's ``k`` nearest neighbours with a different owner.

        Ties are broken by id. If fewer than ``k`` neighbours are found, the distances are padded with ``max_distance``.
        """
        coords = self._places_of(points)
        owners = points["owner"].to_numpy()
        # Deduplicate queries: points with the same owner and coordinates have the same neighbours.
        query_keys = np.column_stack([owners, coords.view(np.int64)])
        _, unique_rows, inverse = np.unique(
            query_keys, axis=0, return_index=True, return_inverse=True
        )
        distances, ids = self._search(
            coords[unique_rows], owners[unique_rows], k, max_distance
        )
        return distances[inverse.ravel()], ids[inverse.ravel()]

    def _search(
        self, coords: np.ndarray, owners: np.ndarray, k: int, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        all_rows = np.arange(len(coords))
        best_dists = np.full((len(coords), k), float(radius))
        best_ids = np.zeros((len(coords), k), np.int64)
        radii = best_dists[:, -1].copy()

        def update_neighbours(rows: np.ndarray, leaf_rows: np.ndarray) -> None:
            if not len(leaf_rows):
                return
            leaf_coords = self._places[leaf_rows]
            bbox_offsets = coords[rows] - coords[rows].clip(
                leaf_coords.min(axis=0), leaf_coords.max(axis=0)
            )
            rows = rows[np.linalg.norm(bbox_offsets, axis=1) <= radii[rows]]
            sq_dists = sum(
                (coords[rows, axis, None] - leaf_coords[:, axis]) ** 2
                for axis in range(len(self._axes))
            )
            is_other_owner = owners[rows, None] != self._owners[leaf_rows]
            dists = np.hstack(
                [best_dists[rows], np.where(is_other_owner, np.sqrt(sq_dists), np.inf)]
            )
            ids = np.hstack(
                [
                    best_ids[rows],
                    np.broadcast_to(self._ids[leaf_rows], is_other_owner.shape),
                ]
            )
            top_k = np.lexsort((ids, dists))[:, :k]
            best_dists[rows], best_ids[rows] = np.take_along_axis(
                dists, top_k, 1
            ), np.take_along_axis(ids, top_k, 1)
            radii[rows] = pad_search_radius(best_dists[rows, -1])

        # Search each point's own leaf first, since its matches prune most of the other leaves.
        own_leaf_ids = np.empty(len(coords), np.int64)
        for leaf, rows in self._root.leaves(coords, np.zeros(len(coords)), all_rows):
            own_leaf_ids[rows] = leaf.number
            update_neighbours(rows, leaf.rows)
        for leaf, rows in self._root.leaves(coords, radii, all_rows):
            update_neighbours(rows[own_leaf_ids[rows] != leaf.number], leaf.rows)
        return best_dists, best_ids
