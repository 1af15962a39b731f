"""Connected components of nodes that share links.

Edges always point to a smaller node ID. Each iteration contracts bounded blocks of edges into stars within tasks,
then redirects every edge to its grandparent (pointer jumping). This halves long chains, so the number of iterations
is logarithmic in their length (based on Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise, stage_to_disk

EDGES_PER_BLOCK = 500_000

_MIN_EDGES_PER_TASK = 10_000
_EDGE_SCHEMA = "node bigint, parent bigint"


def stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Contract ``edges`` into stars, with every node pointing directly at the smallest node in its local component."""
    nodes, endpoint_indices = np.unique(
        edges[["node", "parent"]].to_numpy(), return_inverse=True
    )
    src, dst = endpoint_indices.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return pd.DataFrame({"node": nodes[is_child], "parent": nodes[root][is_child]})


def _contract_edges(edges: DataFrame, n_blocks: int) -> DataFrame:
    # The map-side pass leaves at most one edge per node and batch, so a high-degree node can't skew its block.
    # Its output depends on which rows share a batch, so sort first to keep task retries deterministic.
    reduced_edges = edges.sortWithinPartitions("node", "parent").mapInPandas(
        lambda batches: map(stars, batches), _EDGE_SCHEMA
    )
    return reduced_edges.groupBy(
        expr(f"pmod(xxhash64(node), {n_blocks})")
    ).applyInPandas(stars, _EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    node_roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, has_parent, has_child)"
    )
    return (
        aggregate(node_roles, ["node"], "sum(has_parent) + max(has_child) AS roles")
        .where("roles > 1")
        .isEmpty()
    )


def choose_block_count(edges: DataFrame, edges_per_block: int) -> int:
    """Return enough blocks to keep each within about ``edges_per_block``, and to use all cores on large inputs."""
    n_edges = edges.count()
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(n_edges / edges_per_block),
        min(n_cores, n_edges // _MIN_EDGES_PER_TASK),
    )


def connected_components(
    node_links: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each node in materialised (``node``, ``link``) rows with the smallest node ID in its ``component``."""
    n_blocks = choose_block_count(node_links, edges_per_block)
    edges = salted_join(
        node_links, aggregate(node_links, ["link"], "min(node) AS parent"), ["link"]
    ).select("node", "parent")
    edges = stage_to_disk(_contract_edges(edges.where("node != parent"), n_blocks))
    while not _is_star_forest(edges):
        grandparents = aggregate(
            edges, ["node"], "min(parent) AS onward"
        ).withColumnRenamed("node", "parent")
        joined_edges = salted_join(edges, grandparents, ["parent"], "left")
        edges = stage_to_disk(
            _contract_edges(
                joined_edges.selectExpr("node", "coalesce(onward, parent) AS parent"),
                n_blocks,
            )
        )
    nodes = node_links.select("node").distinct()
    return materialise(
        nodes.join(edges, "node", "left").selectExpr(
            "node", "coalesce(parent, node) AS component"
        )
    )
