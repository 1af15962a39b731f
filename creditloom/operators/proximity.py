"""Multi-source shortest paths, where nodes that share a link are one hop apart.

The node-link edges (``ties``) are partitioned into blocks of bounded size, with neighbours co-located. Each task finds
all shortest paths within its block, and blocks then exchange only improved labels at their boundaries. Blocks without
updates are skipped. The iteration count therefore depends on how often a shortest path crosses a boundary, not on its length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.operators.components import (
    EDGES_PER_BLOCK,
    connected_components,
    choose_block_count,
)
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import stage_to_disk

_BLOCK_NODE_KEYS = ["block", "node"]
_CLUSTERS_PER_BLOCK = 4


def _run_block_dijkstra(rows: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm over a block's edge rows, starting from its seed rows. Labels sort by hops, then source."""
    edges = rows[rows["hops"] < 0]
    seeds = rows[rows["hops"] >= 0]
    links_by_node = defaultdict(list)
    nodes_by_link = defaultdict(list)
    for node, link in zip(edges["node"].tolist(), edges["link"].tolist()):
        links_by_node[node].append(link)
        nodes_by_link[link].append(node)
    heap = sorted(zip(*(seeds[name].tolist() for name in ("hops", "source", "node"))))
    best_labels = {}
    while heap:
        hops, source, node = label = heapq.heappop(heap)
        best_labels.setdefault(node, label)
        for link in links_by_node.pop(node, ()):
            for neighbour in nodes_by_link.pop(link, ()):
                heapq.heappush(heap, (hops + 1, source, neighbour))
    return pd.DataFrame(
        best_labels.values(), columns=["hops", "source", "node"]
    ).assign(block=rows["block"].iloc[0])


def _search(ties: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the best ``label`` per block and node, searching from the block's sources and ``seeds`` along its own edges."""
    inputs = [
        ties.selectExpr(
            *_BLOCK_NODE_KEYS, "string(link) AS link", "-1 AS hops", "0L AS source"
        ),
        ties.where("is_source").selectExpr(
            *_BLOCK_NODE_KEYS, "0 AS hops", "node AS source"
        ),
        seeds.selectExpr(*_BLOCK_NODE_KEYS, "label.*"),
    ]
    schema = "hops int, source bigint, node bigint, block int"
    labels = (
        union_all(inputs).groupBy("block").applyInPandas(_run_block_dijkstra, schema)
    )
    return labels.selectExpr(*_BLOCK_NODE_KEYS, "struct(hops, source) AS label")


def _filter_boundary_edges(
    ties: DataFrame, key: str, partition_column: str
) -> DataFrame:
    """Return the edges whose ``key`` occurs with more than one value of ``partition_column``."""
    boundary_keys = aggregate(
        ties, [key], several=f"min({partition_column}) != max({partition_column})"
    ).where("several")
    return salted_join(ties, boundary_keys.select(key), [key], "left_semi")


def _compute_locality_keys(
    ties: DataFrame, max_clusters: int, depth: int = 0
) -> DataFrame:
    """Compute a sort key, ``address``, for each node that places most neighbours close together.

    A random half of the nodes are each contracted into a neighbour from the other half. The graph is coarsened
    recursively until at most ``max_clusters`` nodes remain, so all levels together cost little more than the first.
    """
    nodes = ties.select("node").distinct()
    if nodes.count() <= max_clusters:
        return nodes.selectExpr("node", "array(node) AS address")
    is_representative = f"xxhash64(node, {depth}) > 0"
    candidates = salted_join(
        ties,
        aggregate(ties.where(is_representative), ["link"], host="min(node)"),
        ["link"],
        "left",
    )
    assignments = stage_to_disk(
        aggregate(
            candidates,
            ["node"],
            home=f"IF({is_representative}, node, coalesce(min(host), node))",
        )
    )
    contracted_edges = (
        salted_join(ties, assignments, ["node"])
        .selectExpr("home AS node", "link")
        .distinct()
    )
    parent_keys = _compute_locality_keys(
        stage_to_disk(_filter_boundary_edges(contracted_edges, "link", "node")),
        max_clusters,
        depth + 1,
    ).withColumnRenamed("node", "home")
    locality_key = "array_append(coalesce(address, array(home)), node) AS address"
    return stage_to_disk(
        salted_join(assignments, parent_keys, ["home"], "left").selectExpr(
            "node", locality_key
        )
    )


def _partition_graph(ties: DataFrame, ties_per_block: int) -> DataFrame:
    """Assign each edge to a ``block``, co-locating connected components and neighbourhoods where they fit."""
    n_blocks = choose_block_count(ties, ties_per_block)
    large_components = aggregate(ties, ["component"], n_ties="count(*)").where(
        f"n_ties > {ties_per_block}"
    )
    large_component_edges = stage_to_disk(
        salted_join(ties, large_components, ["component"], "left_semi").select(
            "node", "link"
        )
    )
    keyed_edges = salted_join(
        ties,
        _compute_locality_keys(large_component_edges, _CLUSTERS_PER_BLOCK * n_blocks),
        ["node"],
        "left",
    )
    partitioned_edges = keyed_edges.repartitionByRange(
        n_blocks, "component", "address", "node", "link"
    )
    return stage_to_disk(
        partitioned_edges.selectExpr(
            "spark_partition_id() AS block", "node", "link", "is_source"
        )
    )


def _propagate_boundary_labels(
    boundary_edges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the best candidate label for each boundary node, from its own ``labels`` in any block or a neighbour's."""
    labelled_edges = salted_join(boundary_edges, labels, _BLOCK_NODE_KEYS)
    best_by_node = aggregate(labelled_edges, ["node"], label="min(label)")
    best_by_link = aggregate(
        labelled_edges,
        ["link"],
        label="min(named_struct('hops', label.hops + 1, 'source', label.source))",
    )
    candidates = union_all(
        [
            salted_join(boundary_edges, best_by_node, ["node"]),
            salted_join(boundary_edges, best_by_link, ["link"]),
        ]
    )
    return aggregate(candidates, _BLOCK_NODE_KEYS, offered="min(label)")


def find_nearest_sources(
    ties: DataFrame, sources: DataFrame, ties_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each node in ``ties`` with its nearest ``source`` and the distance in ``hops``. ``sources`` must be distinct.

    Among equidistant sources, the smallest ID is chosen. Both columns are null if no source is reachable.
    """
    components = connected_components(ties, ties_per_block)
    flagged_nodes = components.join(
        sources.selectExpr("node", "TRUE AS is_source"), "node", "left"
    ).fillna(False)
    reachable_nodes = salted_join(
        flagged_nodes,
        flagged_nodes.where("is_source").select("component").distinct(),
        ["component"],
    )
    block_edges = _partition_graph(
        stage_to_disk(salted_join(ties, reachable_nodes, ["node"])), ties_per_block
    )
    boundary_edges = stage_to_disk(
        union_all(
            _filter_boundary_edges(block_edges, key, "block")
            for key in ("node", "link")
        )
        .drop("is_source")
        .distinct()
    )

    # Labels are tracked only for boundary nodes, and only the active block IDs are collected to the driver.
    boundary_labels = boundary_edges.selectExpr(
        *_BLOCK_NODE_KEYS, "named_struct('hops', 0, 'source', node) AS label"
    ).limit(0)
    frontier = boundary_edges
    while active_blocks := [
        row.block for row in frontier.select("block").distinct().collect()
    ]:
        is_active = col("block").isin(active_blocks)
        local_labels = stage_to_disk(
            _search(
                block_edges.where(is_active), boundary_labels.where(is_active)
            ).join(boundary_edges, _BLOCK_NODE_KEYS, "left_semi")
        )
        merged_labels = aggregate(
            union_all([boundary_labels, local_labels]),
            _BLOCK_NODE_KEYS,
            label="min(label)",
        ).join(
            _propagate_boundary_labels(boundary_edges, local_labels),
            _BLOCK_NODE_KEYS,
            "full",
        )
        is_new = "label IS NULL OR offered < label AS is_new"
        boundary_labels = stage_to_disk(
            merged_labels.selectExpr(
                *_BLOCK_NODE_KEYS, is_new, "least(label, offered) AS label"
            )
        )
        frontier = boundary_labels.where("is_new")

    nearest_sources = aggregate(
        _search(block_edges, boundary_labels), ["node"], label="min(label)"
    ).select("node", "label.*")
    return components.select("node").join(nearest_sources, "node", "left")
