"""Shorten long paths in a directed graph by bypassing low-degree nodes.

A search that advances one hop per pass needs as many passes as the longest path has edges. Each pass
here removes an independent set of low-degree nodes and replaces their edges with shortcuts, preserving
reachability and distances among the remaining nodes. After the reduced graph is searched, each removed
node is resolved once from its neighbours, in reverse order of removal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.graph.components import random_rank_key
from vouchline.operators.joins import join
from vouchline.sources.scratch import ScratchTable, materialize

# Maximum degree of a bypassed node, so that each bypass adds at most 16 shortcut edges.
_LOW_DEGREE_THRESHOLD = 8
# Keep bypassing while each pass retains at most this fraction of the edges.
_BYPASS_RATIO_THRESHOLD = 0.95


def bypass_low_degree_nodes(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the reduced graph's edges and the edges removed in each pass, most recent pass first.

    ``edges`` must be distinct, without self-loops, and have ``src``, ``dst`` and ``cost`` (see ``add_costs``).
    A null ``src`` marks a source outside the graph. Each removed edge has the bypassed ``node``, its
    ``neighbour``, whether the edge ``enters`` the node, and its ``cost``.
    """
    remaining = ScratchTable(edges)
    prev_count = math.inf
    removed_by_pass = []
    while 0 < remaining.count <= _BYPASS_RATIO_THRESHOLD * prev_count:
        removed_by_pass.insert(
            0,
            materialize(
                _select_edges_to_bypass(remaining.rows, seed=len(removed_by_pass))
            ),
        )
        prev_count = remaining.count
        remaining = ScratchTable(
            _add_shortcut_edges(remaining.rows, removed_by_pass[0]), replaces=remaining
        )
    return remaining.rows, removed_by_pass


def add_costs(first_col: str, second_col: str) -> Column:
    """Combine the costs of two consecutive paths, summing ``depth`` and keeping the first path's ``root``."""
    return F.expr(
        f"struct({first_col}.depth + {second_col}.depth AS depth, {first_col}.root AS root)"
    )


def _select_edges_to_bypass(edges: DataFrame, seed: int) -> DataFrame:
    """Return the edges of low-degree nodes, deferring any node with a lower-ranked low-degree neighbour."""
    adjacency = edges.selectExpr(
        "stack(2, dst, src, true, src, dst, false) AS (node, neighbour, enters)", "cost"
    )
    low_degree = (
        adjacency.dropna(subset=["node"])
        .groupBy("node")
        .count()
        .filter(F.col("count") <= _LOW_DEGREE_THRESHOLD)
    )
    candidates = join(adjacency, low_degree, "node", "semi")
    higher_ranked = candidates.filter(
        random_rank_key("neighbour", seed) < random_rank_key("node", seed)
    ).dropna(subset=["neighbour"])
    deferred = join(
        higher_ranked,
        low_degree.withColumnRenamed("node", "neighbour"),
        "neighbour",
        "semi",
    )
    return join(candidates, deferred.select("node"), "node", "anti")


def _add_shortcut_edges(edges: DataFrame, removed_edges: DataFrame) -> DataFrame:
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        edges = join(
            edges,
            removed_edges.selectExpr(f"node AS {endpoint}"),
            endpoint,
            "anti",
            scatter_by=opposite,
        )
    in_edges = removed_edges.filter("enters").selectExpr(
        "node", "neighbour AS src", "cost AS way_in"
    )
    out_edges = removed_edges.filter("NOT enters").selectExpr(
        "node", "neighbour AS dst", "cost AS way_out"
    )
    shortcuts = in_edges.join(out_edges, "node").select(
        "src", "dst", add_costs("way_in", "way_out").alias("cost")
    )
    all_edges = union_all([edges, shortcuts.filter("NOT src <=> dst")])
    return all_edges.groupBy("src", "dst").agg(*alias_columns(cost="min(cost)"))
