"""Compress the single-parent chains of a directed graph.

A node with one parent can only be reached through that parent. Following parent pointers ends at
the node's anchor: a root (in-degree 0) or a junction (in-degree above 1). Nodes on or below a cycle
with no incoming edges never reach an anchor. Graph searches then need to visit only the junctions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join
from vouchline.sources.scratch import ScratchTable, materialize


@dataclass(frozen=True)
class AnchoredGraph:
    """A graph with each node mapped to its anchor."""

    nodes: DataFrame
    """``node``, ``anchor``, the ``distance`` between them, the ``lowest`` node on the path, and the anchor's
    ``kind``. On or below a cycle with no incoming edges, the kind is null and the anchor is an arbitrary ancestor."""

    routes: DataFrame
    """Each edge into a ``junction``, with its ``src``, that node's ``anchor`` and ``kind``, and the
    path ``length`` from the anchor to the junction."""

    jumps: list[DataFrame]
    """Binary lifting tables: the ancestor 1, 2, 4, ... hops above each sufficiently deep ``node``, as ``anchor``."""


def resolve_anchors(edges: DataFrame) -> AnchoredGraph:
    """Resolve each node's anchor by pointer jumping. ``edges`` must be distinct and have no self-loops.

    Stops early if an iteration resolves no nodes, as the rest are on or below cycles with no incoming edges.
    """
    pointers = ScratchTable(_init_parent_pointers(edges), counted=F.isnull("kind"))
    junctions = pointers.rows.filter("kind = 'junction'").selectExpr("node AS dst")
    jumps = [pointers.rows]
    nodes = pointers.rows
    prev_unresolved_count = None
    while pointers.count not in (0, prev_unresolved_count):
        next_pointers = jump_pointers(
            pointers.rows.filter("kind IS NULL"), nodes.filter("is_parent")
        )
        prev_unresolved_count = pointers.count
        pointers = ScratchTable(next_pointers, counted=F.isnull("kind"))
        nodes = union_all([nodes.filter("kind IS NOT NULL"), pointers.rows])
        jumps.append(pointers.rows)

    resolved_parents = nodes.filter("is_parent AND kind IS NOT NULL").withColumnRenamed(
        "node", "src"
    )
    routes = join(
        join(edges, junctions, "dst", "semi"), resolved_parents, "src", "inner"
    ).selectExpr("src", "anchor", "kind", "dst AS junction", "distance + 1 AS length")
    return AnchoredGraph(nodes, materialize(routes), jumps)


def jump_pointers(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, advancing each pointer to its target's anchor."""
    next_hops = targets.selectExpr(
        "node AS anchor", "struct(anchor, distance, lowest, kind) AS onward"
    )
    updated_cols = {
        "anchor": F.col("onward.anchor"),
        "distance": F.expr("distance + onward.distance"),
        "lowest": F.least("lowest", "onward.lowest"),
        "kind": F.col("onward.kind"),
    }
    return (
        join(pointers, next_hops, "anchor", "inner")
        .withColumns(updated_cols)
        .drop("onward")
    )


def _init_parent_pointers(edges: DataFrame) -> DataFrame:
    """Point each node at its only parent, or at itself if it is an anchor."""
    return (
        edges.selectExpr("stack(2, dst, src, src, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(
            *alias_columns(
                parents="count(parent)",
                is_parent="count(parent) < count(*)",
                anchor="if(count(parent) = 1, min(parent), node)",
            )
        )
        .selectExpr(
            "node",
            "is_parent",
            "anchor",
            "if(parents = 1, 1L, 0L) AS distance",
            "anchor AS lowest",
            "CASE WHEN parents = 0 THEN 'root' WHEN parents > 1 THEN 'junction' END AS kind",
        )
    )
