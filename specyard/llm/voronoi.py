"""Voronoi partitioning for the Jaccard similarity join, applied to the bounded number of sets in a single task.

Jaccard distance is a metric. Let r be the maximum distance of a matching pair. If x is in the cell of pivot p and
matches y, whose nearest pivot is q, then d(y, p) <= r + d(x, p) <= r + d(x, q) <= 2r + d(y, q). So y only needs to be
*replicated* to its window: the cells whose pivots are at most 2r farther away than its nearest pivot (Jacox and Samet,
"Metric space similarity joins", 2008).

Sets are replicated only to cells with a lower index than their home cell, and two replicas in a cell are not compared.
Every matching pair is therefore found exactly once. A set's ``visits`` bitmask marks the levels at which it is a replica.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from specyard.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    search_sorted_indices,
    find_run_offsets,
)

PIVOT_CANDIDATES = 16
# Sets farther than this from every pivot go to a single outer cell, so they need little or no replication.
CELL_RADIUS = 0.6
# Split a region only if at most this fraction of its pairwise comparisons would remain.
MAX_SPLIT_COST_RATIO = 0.8

_MAX_LEAF_SETS = 8
_VISIT_BITS = 63
_EPSILON = 1e-9
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Region:
    nodes: np.ndarray
    copies: np.ndarray
    """Number of documents that share each set."""
    visits: np.ndarray
    sets: RaggedArray
    earlier: RaggedArray
    """Each set's anchors that precede this neighbourhood's anchor. Pairs sharing one were already compared there."""

    @classmethod
    def of(cls, members: pa.Table) -> Self:
        numeric_columns = (
            members[name].to_numpy() for name in ("node", "copies", "visits")
        )
        return cls(
            *numeric_columns,
            unpack_shingle_sets(members),
            RaggedArray.of_lists(members["earlier"].combine_chunks())
        )

    def take(self, indices: np.ndarray) -> Self:
        numeric_columns = (
            self.nodes[indices],
            self.copies[indices],
            self.visits[indices],
        )
        return Region(
            *numeric_columns, self.sets.take(indices), self.earlier.take(indices)
        )


def unpack_shingle_sets(members: pa.Table) -> RaggedArray:
    packed = RaggedArray.of_texts(members["shingles"].combine_chunks())
    return RaggedArray(packed.values.view(np.int64), packed.offsets // 8)


def place(
    sets: RaggedArray, candidates: RaggedArray, similarity: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign sets to cells, returning their home cells, a membership matrix (home and window cells) and a core mask.

    The outer cell has the last index. The *core* is the ball of radius r / 2 around the first pivot, in which every
    pair of sets is guaranteed to match.
    """
    max_distance = float(1 - similarity) + _EPSILON
    distances = np.column_stack(
        [
            _compute_jaccard_distances(sets, _compute_pivots(candidates)),
            np.full(len(sets), CELL_RADIUS),
        ]
    )
    home_cells = distances.argmin(axis=1)
    window_radius = np.minimum(
        distances.min(axis=1) + 2 * max_distance, CELL_RADIUS + max_distance
    )
    in_cell = (distances <= window_radius[:, None]) & (
        np.arange(distances.shape[1]) <= home_cells[:, None]
    )
    return home_cells, in_cell, distances[:, 0] < max_distance / 2 - _EPSILON


def _compute_pivots(candidates: RaggedArray) -> RaggedArray:
    """Cluster candidates within the cell radius, largest first, and use each cluster's majority shingles as a pivot."""
    is_neighbour = _compute_jaccard_distances(candidates, candidates) <= CELL_RADIUS
    centers = []
    pivots = []
    for index in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        if not is_neighbour[index, centers].any():
            centers.append(index)
            cluster = candidates.take(np.flatnonzero(is_neighbour[index]))
            pivots.append(_find_frequent_elements(len(cluster) // 2, cluster))
    return RaggedArray(
        np.concatenate([candidates.values[:0], *pivots]),
        lengths_to_offsets(list(map(len, pivots))),
    )


def join(region: Region, similarity: Fraction, level: int) -> Iterator[np.ndarray]:
    """Recursively partition a region around pivots while that saves enough comparisons, then self-join each leaf cell.

    Yield one array per leaf cell, with a column per matched set and three rows: its node, the representative node of
    its connected component within the cell, and the number of documents it matches in the cell.
    """
    set_count = len(region.nodes)
    if set_count > _MAX_LEAF_SETS and level < _VISIT_BITS:
        sample_indices = np.random.default_rng(level).choice(
            set_count, min(PIVOT_CANDIDATES, set_count // 2), replace=False
        )
        home_cells, in_cell, _ = place(
            region.sets, region.sets.take(sample_indices), similarity
        )
        if (in_cell.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * set_count**2:
            for cell, rows in enumerate(map(np.flatnonzero, in_cell.T)):
                subregion = region.take(rows)
                replica_bits = subregion.visits | (
                    (home_cells[rows] != cell).astype(np.int64) << level
                )
                yield from join(
                    replace(subregion, visits=replica_bits), similarity, level + 1
                )
            return
    yield _compare(region, similarity)


def _compare(cell: Region, similarity: Fraction) -> np.ndarray:
    sizes = cell.sets.lengths
    overlaps = _count_pairwise_overlaps(cell.sets)
    adjacency = similarity.denominator * overlaps >= similarity.numerator * (
        sizes[:, None] + sizes - overlaps
    )
    adjacency &= ((cell.visits[:, None] & cell.visits) == 0) & (
        _count_pairwise_overlaps(cell.earlier) == 0
    )
    np.fill_diagonal(adjacency, False)

    roots, prev_roots = np.arange(len(sizes)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        min_roots = np.where(adjacency, roots, roots[:, None]).min(
            axis=1, initial=len(sizes)
        )
        roots = min_roots[min_roots]
    return np.stack([cell.nodes, cell.nodes[roots], adjacency @ cell.copies])[
        :, adjacency.any(axis=1)
    ]


def _compute_jaccard_distances(sets: RaggedArray, pivots: RaggedArray) -> np.ndarray:
    elements = _find_frequent_elements(0, pivots)
    width = _MAX_MATRIX_CELLS // max(len(sets), len(pivots), 1)
    overlaps = np.zeros((len(sets), len(pivots)))
    for left, right in zip(
        _iter_incidence_matrices(sets, elements, width),
        _iter_incidence_matrices(pivots, elements, width),
        strict=True,
    ):
        overlaps += left @ right.T
    return 1 - overlaps / (sets.lengths[:, None] + pivots.lengths - overlaps)


def _count_pairwise_overlaps(sets: RaggedArray) -> np.ndarray:
    """Return the intersection size of each pair of sets. Only off-diagonal entries are meaningful."""
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    if len(sets.values):
        for matrix in _iter_incidence_matrices(
            sets, _find_frequent_elements(1, sets), _MAX_MATRIX_CELLS // len(sets)
        ):
            overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def _find_frequent_elements(count_threshold: int, sets: RaggedArray) -> np.ndarray:
    elements = np.sort(sets.values)
    run_offsets = find_run_offsets(elements)
    return elements[run_offsets[:-1][np.diff(run_offsets) > count_threshold]]


def _iter_incidence_matrices(
    sets: RaggedArray, elements: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the set-element incidence matrix in blocks of ``width`` columns, small enough for exact float32 counts."""
    rows = sets.row_numbers
    columns = search_sorted_indices(elements, sets.values)
    for start in range(0, len(elements), width):
        in_block = (columns >= start) & (columns < start + width)
        matrix = np.zeros((len(sets), min(width, len(elements) - start)), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        yield matrix
