"""Shortest-path distances and connected components for nodes linked by shared group membership.

Both algorithms take ``memberships``: rows of a 64-bit ``node`` and a ``group``. They operate on these
rows directly and never expand a group into pairwise edges. Each iteration is materialized to shared
storage, which truncates the lineage and limits recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from filmhouse.functions.sql import exprs
from filmhouse.operators.joins import cluster_by, lookup_join
from filmhouse.workspace import materialize, materialize_if_large

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def bfs_distances(memberships: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``source_nodes`` until no new nodes are reached.

    Returns each reachable ``node``, its distance in ``hops``, and ``via``: its smallest neighbour that is
    one hop closer to a source. Each iteration materializes only the groups and nodes it reaches. The
    memberships are pruned only once over half of the remaining rows are visited, and hot key detection
    runs only once.
    """
    frontier = materialize(
        source_nodes.selectExpr("node", "0 AS hops", "bigint(NULL) AS via")
    )
    levels, visited_levels = [frontier], []
    remaining = memberships
    n_remaining = memberships.count()
    n_visited = 0
    previous_groups = memberships.select("group").limit(0)
    while True:
        frontier_memberships = lookup_join(
            remaining, frontier.select("node"), ["node"], "left_semi", like=memberships
        )
        frontier_groups = materialize(
            frontier_memberships.groupBy("group").agg(
                *exprs("min(node) AS via", "count(*) AS n_members")
            )
        )
        n_frontier_memberships = frontier_groups.selectExpr("sum(n_members)").first()[0]
        if not n_frontier_memberships:
            return reduce(DataFrame.union, levels)
        # A group's members are at most one hop apart, so only the previous iteration can have expanded it.
        new_groups = frontier_groups.select("group", "via").join(
            previous_groups, "group", "left_anti"
        )
        neighbours = lookup_join(
            remaining, new_groups, ["group"], like=memberships
        ).groupBy("node")
        neighbours = neighbours.agg(*exprs(f"{len(levels)} AS hops", "min(via) AS via"))
        visited_levels.append(frontier.select("node"))
        frontier = materialize(neighbours.join(visited_levels[-1], "node", "left_anti"))
        levels.append(frontier)
        previous_groups = frontier_groups.select("group")
        n_visited = n_visited + n_frontier_memberships
        if 2 * n_visited > n_remaining:
            visited_nodes = reduce(DataFrame.union, visited_levels)
            remaining = materialize(
                lookup_join(
                    remaining, visited_nodes, ["node"], "left_anti", like=memberships
                )
            )
            visited_levels = []
            n_remaining = n_remaining - n_visited
            n_visited = 0


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``: the smallest node ID in its connected component."""
    group_min_nodes = memberships.groupBy("group").agg(*exprs("min(node) AS other"))
    return _contract_edges(
        lookup_join(memberships, group_min_nodes, ["group"]).select("node", "other")
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, but for a materialized edge list with columns ``node`` and ``other``."""
    if edges.count() <= EDGES_PER_CHUNK:
        return (
            edges.coalesce(1)
            .mapInArrow(_find_local_roots, "node long, root long")
            .toDF("node", "component")
        )
    return _contract_edges(
        cluster_by(
            edges.selectExpr("stack(2, node, other, other, node) AS (node, other)"),
            ["node"],
        )
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition, then merge the local components recursively.

    Conflicting roots for the same node form the edges of a smaller graph. That graph is repartitioned by
    node, so that long paths shrink quickly, and contracted again until it fits in a single chunk.
    """
    local_roots = materialize(
        edges.mapInArrow(_find_local_roots, "node long, root long")
    )
    labels = materialize_if_large(
        local_roots.groupBy("node").agg(*exprs("min(root) AS component"))
    )
    conflicts = lookup_join(local_roots, labels, ["node"]).filter("root != component")
    contracted_edges = materialize(
        conflicts.selectExpr("root AS node", "component AS other").distinct()
    )
    final_labels = materialize(
        connected_components_from_edges(contracted_edges).selectExpr(
            "node AS component", "component AS final"
        )
    )
    relabelled = lookup_join(labels, final_labels, ["component"], "left")
    return relabelled.selectExpr("node", "coalesce(final, component) AS component")


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_CHUNK:
            yield _find_component_roots(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _find_component_roots(pa.Table.from_batches(chunk))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the smallest node in its component, using a vectorized union-find."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    src, dst = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
