"""Find connected components of nodes that are linked, directly or transitively, by shared keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specyard.operators.groups import compute_salt
from specyard.storage.scratch import materialize, materialize_with_count


def build_edges_by_key(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges (``node``, ``other``) that connect all ``nodes`` with the same ``keys``.

    A group of n nodes gets n - 1 edges instead of all pairs: each node links to the minimum node in its salt bucket,
    and only those bucket minimums share a window partition, where they link to the group minimum.
    """
    salted = nodes.withColumn("_salt", compute_salt(nodes, "node"))
    bucket_edges = salted.withColumn(
        "other", F.min("node").over(Window.partitionBy(*keys, "_salt"))
    )
    merge_window = Window.partitionBy(*keys, F.expr("if(node = other, NULL, _salt)"))
    return bucket_edges.select("node", F.min("other").over(merge_window).alias("other"))


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` id to ``nodes``. Two nodes share an id if and only if a path in ``edges`` connects them.

    Nodes are bigints. Each iteration contracts every node into a leader among its neighbours, removing a constant
    fraction of the nodes, so the iteration count is logarithmic in the path length (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges, edge_count = materialize_with_count(_simplify_edges(edges))
    leader_mappings = []
    while edge_count:
        leaders = materialize(_choose_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        edges, edge_count = materialize_with_count(
            _simplify_edges(_contract_edges(edges, leaders))
        )

    labels = (
        leader_mappings.pop()
        if leader_mappings
        else edges.withColumnRenamed("other", "leader")
    )
    for leaders in reversed(leader_mappings):
        final_leaders = labels.selectExpr("node AS leader", "leader AS last_leader")
        labelled = leaders.join(final_leaders, "leader", "left")
        labels = materialize(
            labelled.selectExpr("node", "coalesce(last_leader, leader) AS leader")
        )
    labels = labels.withColumnRenamed("leader", "component")
    return nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges.filter("node != other")
        .selectExpr("greatest(node, other) node", "least(node, other) other")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's ``leader``: the node with the smallest sort key among itself and its neighbours.

    The key alternates between id and hash: ids collapse stars at once but barely shorten paths; hashes do the reverse.
    """
    neighbours = edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    sort_key_template = f"xxhash64({{}}, {iteration})" if iteration % 2 else "{}"
    node_key = sort_key_template.format("node")
    other_key = sort_key_template.format("other")
    return neighbours.groupBy("node").agg(
        F.expr(
            f"min_by(if({node_key} < {other_key}, node, other), least({node_key}, {other_key})) AS leader"
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    half_contracted = edges.join(leaders, "node").selectExpr(
        "other AS node", "leader AS other"
    )
    return half_contracted.join(leaders, "node").selectExpr("leader AS node", "other")
