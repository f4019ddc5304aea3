"""Shortest distances from the roots of a directed graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.graph.anchors import resolve_anchors
from vouchline.operators.graph.bypass import add_costs, bypass_low_degree_nodes
from vouchline.operators.joins import join
from vouchline.sources.scratch import ScratchTable, materialize

# Most searches converge within this many passes. Reducing the graph only pays off for longer ones.
_SHALLOW_SEARCH_MAX_PASSES = 8


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest ``root`` and its ``depth``; both are null if no root reaches it.

    ``edges`` must be distinct and have no self-loops. Ties are broken by the smallest root.
    """
    graph = resolve_anchors(edges)
    return join(graph.nodes, _find_junction_roots(graph.routes), "anchor").selectExpr(
        "node",
        "if(kind = 'root', anchor, best.root) AS root",
        "distance + if(kind = 'root', 0, best.depth) AS depth",
    )


def _find_junction_roots(routes: DataFrame) -> DataFrame:
    """Return the ``best`` depth and root for each reachable junction, keyed by ``anchor``."""
    edges = materialize(
        routes.groupBy(
            *alias_columns(src="if(kind = 'junction', anchor, NULL)", dst="junction")
        )
        .agg(
            *alias_columns(
                cost="min(struct(length AS depth, if(kind = 'root', anchor, NULL) AS root))"
            )
        )
        .filter("NOT src <=> dst")
    )
    costs = _find_shortest_paths(edges, _SHALLOW_SEARCH_MAX_PASSES)
    if costs is None:
        core, removed_by_pass = bypass_low_degree_nodes(edges)
        costs = materialize(_find_shortest_paths(core))
        for removed_edges in removed_by_pass:
            in_edges = removed_edges.filter("enters").selectExpr(
                "neighbour AS src", "node AS dst", "cost"
            )
            bypassed_costs = _min_cost_per_node(
                [_get_initial_costs(in_edges), _propagate_costs(in_edges, costs)]
            )
            costs = costs.unionByName(materialize(bypassed_costs))
    return costs.withColumnRenamed("node", "anchor")


def _find_shortest_paths(
    edges: DataFrame, max_passes: float = math.inf
) -> DataFrame | None:
    """Relax edges from the roots, writing only improved costs. Return None if not converged in ``max_passes``."""
    updates = [ScratchTable(_get_initial_costs(edges))]
    while updates[-1].count:
        if len(updates) > max_passes:
            return None
        known_costs = _min_cost_per_node(
            [update.rows for update in updates]
        ).withColumnRenamed("best", "known")
        candidates = join(
            _min_cost_per_node([_propagate_costs(edges, updates[-1].rows)]),
            known_costs,
            "node",
        )
        updates.append(
            ScratchTable(
                candidates.filter("known IS NULL OR best < known").drop("known")
            )
        )
    return _min_cost_per_node([update.rows for update in updates])


def _get_initial_costs(edges: DataFrame) -> DataFrame:
    return edges.filter("src IS NULL").selectExpr("dst AS node", "cost AS best")


def _propagate_costs(edges: DataFrame, costs: DataFrame) -> DataFrame:
    out_edges = join(edges, costs.withColumnRenamed("node", "src"), "src", "inner")
    return out_edges.select(*alias_columns(node="dst", best=add_costs("best", "cost")))


def _min_cost_per_node(candidates: list[DataFrame]) -> DataFrame:
    return union_all(candidates).groupBy("node").agg(F.min("best").alias("best"))
