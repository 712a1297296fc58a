"""Exact k-nearest-neighbour search between points with different owners, without a cross join.

A sample of the candidates partitions the space into cells with similar point counts, and oversized cells are
resampled and split again. A query point's neighbours in the sample give an upper bound on the distance to its true
neighbours, so only cells within that radius are searched and their results merged. Samples are shuffled with the
other rows: nothing is collected to the driver, and each task holds a bounded number of points.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from specyard.operators.groups import top_n_per_group, skew_join
from specyard.operators.point_index import PointIndex, KDTreeNode, pad_search_radius
from specyard.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_sum,
)

# Maximum number of candidates per cell.
MAX_POINTS_PER_CELL = 8_192

_POINTS_PER_TASK = 65_536
_SAMPLES_PER_CELL = 128
_MAX_SAMPLES = 16_384
_NEIGHBOUR_SCHEMA = "id bigint, neighbour_id bigint, distance double"


def find_cross_owner_neighbours(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    max_distance: float,
    max_cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours with a different ``owner`` and a distance below ``max_distance``.

    ``points`` must have a unique bigint ``id``, a bigint ``owner`` and finite doubles in ``axes``. The result contains
    ``id``, ``neighbour_id``, the Euclidean ``distance`` and a one-based rank in ``place``. Ties are broken by the
    smaller id, so the result is independent of partitioning and ``max_cell_points``.
    """
    points, point_count = materialize_with_count(points.select("id", "owner", *axes))
    # Among points with identical coordinates, keeping the first k per owner and 2k overall preserves every top k.
    per_owner = top_n_per_group(points, [*axes, "owner"], ["id"], k).drop("place")
    candidates, candidate_count = materialize_with_count(
        top_n_per_group(per_owner, axes, ["id"], 2 * k).drop("place")
    )
    search = _NeighbourSearch(
        tuple(axes), k, float(max_distance), max(max_cell_points, 8 * k)
    )

    # The reach column holds the search radius for query points and is null for candidates.
    df = points.withColumn("reach", F.lit(search.max_distance)).unionByName(
        candidates, allowMissingColumns=True
    )
    pending = df.selectExpr(
        "*",
        "'' AS cell",
        f"{candidate_count}L AS candidates",
        f"{point_count}L AS searchers",
    )
    partitioned_dfs, pending_cell_count = [], 1
    while pending_cell_count:
        df, pending_cell_count = _split_cells(pending, search)
        partitioned_dfs.append(df.filter(f"candidates <= {search.cell_points}"))
        pending = df.filter(f"candidates > {search.cell_points}")

    df = reduce(DataFrame.unionByName, partitioned_dfs)
    grouped = _group_by_salted_cell(
        df.filter("reach IS NOT NULL"), df.filter("reach IS NULL"), F.col("searchers")
    )
    neighbours = grouped.applyInArrow(
        lambda batch: search.find(batch), _NEIGHBOUR_SCHEMA
    )
    return top_n_per_group(neighbours, ["id"], ["distance", "neighbour_id"], k)


@dataclass(frozen=True)
class _NeighbourSearch:
    axes: tuple[str, ...]
    k: int
    max_distance: float
    cell_points: int

    def route(self, batch: pa.Table) -> pa.Table:
        """Assign each candidate to its subcell (``part``) and each query point to all subcells within its radius."""
        sample = batch.filter(pc.field("shared")).sort_by("id")
        points = batch.filter(~pc.field("shared")).select(
            ["id", "owner", *self.axes, "cell", "reach"]
        )
        candidates = points.filter(pc.field("reach").is_null())
        queries = points.filter(pc.field("reach").is_valid())

        target_leaf_size = (
            len(sample) * self.cell_points // (2 * batch["candidates"][0].as_py())
        )
        partition_tree = PointIndex(
            sample,
            self.axes,
            leaf_size=max(1, min(target_leaf_size, _SAMPLES_PER_CELL)),
        )
        distances, _ = PointIndex(sample, self.axes).nearest(
            queries, self.k, self.max_distance
        )
        radii = np.minimum(
            queries["reach"].to_numpy(), pad_search_radius(distances[:, -1])
        )
        queries = queries.drop_columns("reach").append_column("reach", pa.array(radii))
        candidate_leaves = partition_tree.leaves(candidates)
        query_leaves = partition_tree.leaves(queries, radii)
        return pa.concat_tables(
            [
                _replicate_to_partitions(candidates, candidate_leaves),
                _replicate_to_partitions(queries, query_leaves),
            ]
        )

    def find(self, batch: pa.Table) -> pa.Table:
        candidates = batch.filter(pc.field("shared"))
        queries = batch.filter(~pc.field("shared"))
        distances, ids = PointIndex(candidates, self.axes).nearest(
            queries, self.k, self.max_distance
        )
        match_indices = np.nonzero(distances < self.max_distance)
        columns = [
            queries["id"].take(match_indices[0]),
            ids[match_indices],
            distances[match_indices],
        ]
        return pa.table(columns, ["id", "neighbour_id", "distance"])


def _replicate_to_partitions(
    points: pa.Table, rows_by_leaf: Iterable[tuple[KDTreeNode, np.ndarray]]
) -> pa.Table:
    assignments = (
        np.stack([rows, np.full(len(rows), leaf.number)]) for leaf, rows in rows_by_leaf
    )
    rows, partition_ids = np.hstack([np.zeros((2, 0), np.int64), *assignments])
    return points.take(rows).append_column("part", pa.array(partition_ids))


def _group_by_salted_cell(
    df: DataFrame, shared: DataFrame, cell_row_count: Column
) -> GroupedData:
    """Group ``df`` by cell and salt to bound task size, replicating each cell's ``shared`` rows to every bucket."""
    num_salts = F.ceil(cell_row_count / _POINTS_PER_TASK)
    df = df.withColumns(
        {"shared": F.lit(False), "portion": F.pmod(F.xxhash64("cell", "id"), num_salts)}
    )
    shared = shared.withColumn("shared", F.lit(True)).withColumn(
        "portion", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.unionByName(shared).groupBy("cell", "portion")


def _split_cells(df: DataFrame, search: _NeighbourSearch) -> tuple[DataFrame, int]:
    """Split each cell into subcells, returning the reassigned rows and the number of subcells still oversized."""
    sample_size_expr = f"least({_MAX_SAMPLES}, {_SAMPLES_PER_CELL} * (4 + 2 * candidates DIV {search.cell_points}))"
    sample = df.filter(
        f"reach IS NULL AND pmod(xxhash64(id, cell), candidates) < {sample_size_expr}"
    )
    schema = df.selectExpr(
        "id", "owner", *search.axes, "cell", "reach", "0L AS part"
    ).schema.toNullable()
    grouped = _group_by_salted_cell(
        df, sample, F.col("candidates") + F.col("searchers")
    )
    routed = grouped.applyInArrow(lambda batch: search.route(batch), schema)
    assigned = materialize(
        routed.withColumn("cell", F.concat_ws("/", "cell", "part")).drop("part")
    )

    owner_expr = "if(reach IS NULL, owner, NULL)"
    cell_stats = assigned.groupBy("cell").agg(
        F.expr("count_if(reach IS NULL) AS candidates"),
        F.count("reach").alias("searchers"),
        F.expr(
            f"if(min({owner_expr}) = max({owner_expr}), min({owner_expr}), NULL) AS sole_owner"
        ),
    )
    active_cells = cell_stats.filter("candidates > 0 AND searchers > 0")
    cells, oversized_count = materialize_with_sum(
        active_cells, f"int(candidates > {search.cell_points})"
    )
    pruned = skew_join(assigned, cells, ["cell"], "id").filter(
        "reach IS NULL OR NOT owner <=> sole_owner"
    )
    return pruned.drop("sole_owner"), oversized_count
