"""Strongly connected components of a directed graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.graph.anchors import (
    AnchoredGraph,
    jump_pointers,
    resolve_anchors,
)
from vouchline.operators.graph.bypass import bypass_low_degree_nodes
from vouchline.operators.graph.components import random_rank_key
from vouchline.operators.joins import join, mark_matches
from vouchline.sources.scratch import ScratchTable, materialize

# Keep trimming while each pass retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.9
# Compact the label update tables once there are this many.
_MAX_LABEL_TABLES = 8


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that lies on a cycle with its ``component``, identified by a member node.

    ``edges`` must be distinct and have no self-loops. A cycle either has no incoming edges or passes
    through junctions, so only the small graph of routes between junctions needs a general search.
    """
    graph = resolve_anchors(materialize(_drop_dead_ends(edges)))
    isolated_cycles = _find_isolated_cycles(graph.jumps[-1].filter("kind IS NULL"))
    return isolated_cycles.unionByName(_find_junction_cycles(graph))


def _find_isolated_cycles(pointers: DataFrame) -> DataFrame:
    """Find cycles without junctions by pointer jumping, dropping unreferenced nodes in each pass.

    A cycle is identified by its minimum node, which has reached every member once no jump lowers ``lowest``.
    """
    checkpoint = None
    while checkpoint is None or checkpoint.count:
        flagged = mark_matches(
            pointers, pointers.selectExpr("anchor AS node"), "node", "pointed_at"
        )
        checkpoint = ScratchTable(
            jump_pointers(
                flagged.withColumn("lowest_before", F.col("lowest")), pointers
            ),
            counted=F.expr("NOT pointed_at OR lowest < lowest_before"),
            replaces=checkpoint,
        )
        pointers = checkpoint.rows.filter("pointed_at").drop("pointed_at")
    return pointers.selectExpr("node", "lowest AS component")


def _find_junction_cycles(graph: AnchoredGraph) -> DataFrame:
    """Return the nodes on routes that start and end in the same component of the junction graph."""
    routes = graph.routes.filter("kind = 'junction'")
    components = _find_components(
        routes.selectExpr("anchor AS src", "junction AS dst").filter("src <> dst")
    )
    for endpoint in ("anchor", "junction"):
        routes = join(
            routes,
            components.selectExpr(f"node AS {endpoint}", f"component AS of_{endpoint}"),
            endpoint,
        )
    members = routes.filter("anchor = junction OR of_anchor = of_junction").selectExpr(
        "src AS node", "coalesce(of_anchor, anchor) AS component"
    )
    # Binary lifting: every distance is a sum of stored jumps, so taking or skipping each covers the whole route.
    for ancestors in graph.jumps:
        members = (
            join(members, ancestors.select("node", "anchor"), "node")
            .selectExpr(
                "explode(array_compact(array(node, anchor))) AS node", "component"
            )
            .distinct()
        )
    return members


def _find_components(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components of an arbitrary graph. Singleton components may be omitted.

    A bypassed node belongs to a component if it has edges both from and to that component.
    """
    trimmed = _trim(ScratchTable(_drop_dead_ends(edges.distinct()))).rows
    core, removed_by_pass = bypass_low_degree_nodes(
        trimmed.withColumn("cost", F.expr("struct(1L AS depth, 0 AS root)"))
    )
    components = _find_components_by_label_propagation(core.select("src", "dst"))
    for removed_edges in removed_by_pass:
        labelled_edges = join(
            removed_edges,
            components.withColumnRenamed("node", "neighbour"),
            "neighbour",
        )
        members = (
            labelled_edges.groupBy(
                "node", F.coalesce("component", "neighbour").alias("component")
            )
            .agg(F.expr("bool_or(enters) AND NOT bool_and(enters) AS both_ways"))
            .filter("both_ways")
        )
        components = components.unionByName(materialize(members.drop("both_ways")))
    return components.selectExpr(
        "explode(array(node, component)) AS node", "component"
    ).distinct()


def _find_components_by_label_propagation(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components of a graph without long chains of low-degree nodes.

    Each node is labelled with its lowest-ranked upstream and downstream nodes. If the two are equal,
    that node identifies the component. An edge whose endpoints differ in either label lies on no cycle
    and is dropped, splitting the remainder into subgraphs that are ranked again with a new seed.
    """
    component_dfs = [edges.selectExpr("src AS node", "src AS component").limit(0)]
    remaining = ScratchTable(edges)
    while remaining.count:
        labels = _propagate_min_labels(remaining.rows, seed=len(component_dfs))
        component_dfs.append(
            labels.filter("upstream = downstream").selectExpr(
                "node", "upstream AS component"
            )
        )
        unresolved = labels.filter("upstream <> downstream")
        src_labels, dst_labels = (
            unresolved.withColumnRenamed("node", endpoint)
            for endpoint in ("src", "dst")
        )
        labelled_edges = join(remaining.rows, src_labels, "src", "inner")
        same_label_edges = join(
            labelled_edges, dst_labels, ["dst", "upstream", "downstream"], "semi"
        )
        remaining = _trim(
            ScratchTable(same_label_edges.select("src", "dst"), replaces=remaining)
        )
    return union_all(component_dfs)


def _trim(edges: ScratchTable) -> ScratchTable:
    """Repeatedly drop source and sink nodes while doing so shrinks the graph quickly."""
    prev_count = math.inf
    while 0 < edges.count <= _TRIM_RATIO_THRESHOLD * prev_count:
        prev_count = edges.count
        edges = ScratchTable(_drop_dead_ends(edges.rows), replaces=edges)
    return edges


def _drop_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep only the edges between nodes that have both incoming and outgoing edges."""
    internal_nodes = (
        edges.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
        .groupBy("node")
        .agg(F.expr("bool_or(leaves) AND NOT bool_and(leaves) AS both_ways"))
        .filter("both_ways")
    )
    for endpoint in ("dst", "src"):
        edges = join(
            edges, internal_nodes.selectExpr(f"node AS {endpoint}"), endpoint, "semi"
        )
    return edges


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-ranked upstream and downstream nodes, including itself.

    Labels propagate forward and backward in the same pass. Each node also adopts the label of the node
    it is labelled with (pointer jumping), which speeds up convergence on chains. A pass sends only the
    previous pass's updates along the edges and writes only the labels it changes.
    """
    adjacency = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, receiver)"
    )
    labels = adjacency.groupBy("forward", F.col("receiver").alias("node")).agg(
        F.min(
            F.least(random_rank_key("node", seed), random_rank_key("receiver", seed))
        ).alias("label")
    )
    label_tables = [ScratchTable(labels)]
    frontier = labels = label_tables[0].rows
    while label_tables[-1].count:
        if len(label_tables) == _MAX_LABEL_TABLES:
            label_tables = [ScratchTable(labels, replaces=label_tables[0])]
            labels = label_tables[0].rows
        jumps = labels.selectExpr("forward", "label.node AS node", "node AS receiver")
        messages = union_all(
            join(*sides, ["node", "forward"], "inner")
            for sides in [(adjacency, frontier), (jumps, labels)]
        )
        updates = (
            union_all(
                [
                    labels,
                    messages.selectExpr(
                        "forward", "receiver AS node", "label AS offer"
                    ),
                ]
            )
            .groupBy("forward", "node")
            .agg(*alias_columns(before="min(label)", offer="min(offer)"))
            .filter("offer < before")
        )
        label_tables.append(
            ScratchTable(updates.selectExpr("forward", "node", "offer AS label"))
        )
        frontier, history = label_tables[-1].rows, union_all(
            table.rows for table in label_tables
        )
        labels = history.groupBy("forward", "node").agg(
            *alias_columns(label="min(label)")
        )
    return (
        materialize(labels)
        .groupBy("node")
        .agg(
            *alias_columns(
                upstream="min(if(forward, label.node, NULL))",
                downstream="min(if(forward, NULL, label.node))",
            )
        )
    )
