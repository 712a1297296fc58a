"""Distributed recursive partitioning for the Jaccard join (after Silva and Reed, "Exploiting MapReduce-based
similarity joins", 2012).

A region too large for one task is split around pivots in parallel, level by level. Once it fits, the recursion
continues inside a single task. Some regions, such as large groups of near-duplicates, are so dense that every boundary
window covers them. There the triangle inequality guarantees that the sets near the pivot (the core) are all similar,
so their links are counted without comparing them. The rest are split into blocks, with one task per block pair. That
work is evenly distributed and emits one row per set and task, but is quadratic in the number of non-core sets.
"""

from fractions import Fraction
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specyard.llm import voronoi
from specyard.llm.batches import RaggedArray, lengths_to_offsets
from specyard.operators.groups import skew_join, with_group_aggregates
from specyard.session import shuffle_partitions
from specyard.storage.scratch import materialize, materialize_with_sum

# Maximum load per task: 8 MB of shingles, or about 500 sets.
MAX_TASK_LOAD = 2**20
_LOAD_PER_SET = 2048
_MAX_ROUNDS = 12

# ``visits`` bitmask: bit 0 is reserved for the caller, bits 1-3 flag the core and a task's blocks, pivots use the rest.
_CORE = 2
_FIRST_BLOCK = 4
_SECOND_BLOCK = 8
_FIRST_LEVEL = 4


def load(size_col: str) -> Column:
    """Return the load a set adds to its region, given its shingle count in ``size_col``."""
    return F.col(size_col) + _LOAD_PER_SET


def join_regions(
    members: DataFrame, threshold: Fraction, task_load: int = MAX_TASK_LOAD
) -> DataFrame:
    """Run the similarity join within each region and return materialized rows (``node``, ``other``, ``links``).

    ``members`` must be materialized and contain the :class:`voronoi.Region` fields plus each set's ``size``,
    ``region``, ``region_sets`` and ``region_load``. The (``node``, ``other``) edges have the same connected components
    as the full similarity graph, and summing ``links`` per node gives the number of documents similar to it.
    """
    finished_dfs, level = [], _FIRST_LEVEL
    members = members.withColumn("dense", F.lit(False))
    needs_split = (F.col("region_load") > task_load) & ~F.col("dense")
    while level < _FIRST_LEVEL + _MAX_ROUNDS and members.filter(needs_split).count():
        finished_dfs.append(members.filter(~needs_split))
        members = _split_oversized_regions(
            members.filter(needs_split), threshold, level, task_load
        )
        level += 1

    def join_in_task(region: pa.Table) -> pa.Table:
        edges = np.hstack(
            list(voronoi.join(voronoi.Region.of(region), threshold, level))
        )
        return pa.table(list(edges), names=["node", "other", "links"])

    members = reduce(DataFrame.unionByName, finished_dfs, members)
    block_pairs = _replicate_to_block_pairs(members, task_load).groupBy(
        "region", "low", "high"
    )
    block_edges = materialize(
        block_pairs.applyInArrow(
            join_in_task, "node bigint, other bigint, links bigint"
        )
    )
    return block_edges.union(materialize(_build_core_edges(members)))


def _build_core_edges(members: DataFrame) -> DataFrame:
    core = members.filter(f"dense AND visits = {_CORE}").select(
        "region", "node", "copies"
    )
    with_totals = with_group_aggregates(
        core, ["region"], "node", other=(F.min, "node"), documents=(F.sum, "copies")
    )
    return with_totals.selectExpr("node", "other", "documents - copies AS links")


def _split_oversized_regions(
    members: DataFrame, threshold: Fraction, level: int, task_load: int
) -> DataFrame:
    """Split each region into Voronoi cells with boundary replicas, or mark it ``dense`` if that is too costly."""
    assigned = materialize(_assign_cells(members, threshold, level, task_load))
    cell_stats = (
        assigned.withColumn("cell", F.explode("cells"))
        .groupBy("region", "region_sets", "cell")
        .agg(F.count("*").alias("sets"), F.sum(load("size")).alias("load"))
    )
    region_stats = cell_stats.groupBy("region").agg(
        F.expr(
            "map_from_entries(collect_list(struct(cell, struct(sets, load)))) AS figures"
        ),
        F.expr(
            f"sum(pow(sets / region_sets, 2)) > {voronoi.MAX_SPLIT_COST_RATIO} AS dense"
        ),
    )
    with_stats = skew_join(
        assigned.drop("dense"), materialize(region_stats), ["region"], "node"
    )
    exploded = with_stats.withColumn(
        "cell", F.explode_outer(F.when(~F.col("dense"), F.col("cells")))
    )
    # All core links are counted here, so exclude sets that are also compared elsewhere to avoid double counting.
    core_predicate = "dense AND in_core AND visits = 0 AND size(earlier) = 0"
    updates = {
        "region": "concat_ws('/', region, cell)",
        "region_sets": "coalesce(figures[cell].sets, region_sets)",
        "region_load": "coalesce(figures[cell].load, region_load)",
        "visits": f"if({core_predicate}, {_CORE}L, visits | if(cell != own_cell, {1 << level}L, 0L))",
    }
    return exploded.withColumns(
        {name: F.expr(value) for name, value in updates.items()}
    ).select(members.columns)


def _assign_cells(
    members: DataFrame, threshold: Fraction, level: int, task_load: int
) -> DataFrame:
    """Add ``own_cell``, ``cells`` and ``in_core``. Pivot candidates are replicated to every shard of their region."""
    n_shards = F.least("region_sets", F.ceil(4 * F.col("region_load") / task_load))
    is_candidate = (
        F.pmod(F.xxhash64("node", "region"), "region_sets") < voronoi.PIVOT_CANDIDATES
    )
    all_shards = F.explode(F.sequence(F.lit(0), n_shards - 1))
    candidates = (
        members.filter(is_candidate)
        .withColumn("portion", all_shards)
        .withColumn("pivot", F.lit(True))
    )
    salted = members.withColumns(
        {
            "portion": F.pmod(F.xxhash64("node", F.lit(level)), n_shards),
            "pivot": F.lit(False),
        }
    )
    columns = members.columns
    new_fields = StructType.fromDDL(
        "own_cell bigint, cells array<bigint>, in_core boolean"
    )

    def assign_shard_cells(shard: pa.Table) -> pa.Table:
        pivots = shard.filter(shard["pivot"]).sort_by("node")
        sets = shard.filter(pc.invert(shard["pivot"])).select(columns)
        own_cell, in_cell, in_core = voronoi.place(
            voronoi.unpack_shingle_sets(sets),
            voronoi.unpack_shingle_sets(pivots),
            threshold,
        )
        cells = RaggedArray(
            np.nonzero(in_cell)[1], lengths_to_offsets(in_cell.sum(axis=1))
        ).to_lists()
        return pa.table(
            [*sets.columns, own_cell, cells, in_core], [*columns, *new_fields.names]
        )

    schema = StructType([*members.schema, *new_fields]).toNullable()
    return (
        salted.unionByName(candidates)
        .groupBy("region", "portion")
        .applyInArrow(assign_shard_cells, schema)
    )


def _replicate_to_block_pairs(members: DataFrame, task_load: int) -> DataFrame:
    """Replicate each set to every block pair (``low``, ``high``) containing its block. A small region is one block.

    Sets with the same ``clan`` key need no comparison, because they are in the core or are compared elsewhere. Blocks
    of a region's largest such group are therefore paired only with the other blocks, never with each other.
    """
    is_large = F.col("region_load") > task_load
    members = members.withColumn(
        "clan", F.expr("coalesce(get(earlier, 0), nullif(-visits, 0))")
    )
    groups = members.filter(is_large).groupBy("region", "region_load", "clan")
    groups = groups.agg(F.sum(load("size")).alias("load"), F.count("*").alias("sets"))
    largest = F.expr("max(nvl2(clan, struct(load, sets, clan), NULL)) AS largest")
    large_regions, cost = materialize_with_sum(
        groups.groupBy("region", "region_load").agg(largest),
        "pow(region_load, 2) - pow(coalesce(largest.load, 0), 2)",
    )
    # Use the largest block size at which the large regions together still keep every shuffle partition busy.
    block_load = min(
        max(sqrt(cost / (4 * shuffle_partitions(members.sparkSession))), task_load / 8),
        task_load,
    )

    def count_blocks(set_count: Column, total_load: Column) -> Column:
        return F.least(set_count, F.ceil(total_load / block_load))

    group_size = F.zeroifnull("largest.sets")
    group_load = F.zeroifnull("largest.load")
    n_other_blocks = F.when(
        is_large,
        count_blocks(
            F.col("region_sets") - group_size, F.col("region_load") - group_load
        ),
    ).otherwise(1)
    with_block_counts = skew_join(
        members, large_regions.drop("region_load"), ["region"], "node", "left"
    ).withColumns(
        {
            "others": n_other_blocks,
            "of_clan": count_blocks(group_size, group_load),
            "in_clan": F.expr("clan = largest.clan"),
        }
    )
    block_expr = "if(in_clan, others + pmod(xxhash64(node), of_clan), pmod(xxhash64(node), others))"
    return (
        with_block_counts.filter("region_sets > 1 AND others > 0")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, others + if(in_clan, 0, of_clan) - 1))"),
        )
        .selectExpr(
            "region",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            f"visits | if(block < partner, {_FIRST_BLOCK}L, 0L) | if(block > partner, {_SECOND_BLOCK}L, 0L) AS visits",
            "node",
            "copies",
            "shingles",
            "earlier",
        )
    )
