"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.operators.frames import union_all
from vouchline.operators.joins import join
from vouchline.sources.scratch import ScratchTable, materialize


def random_rank_key(node_col: str, seed: int) -> Column:
    """Build a struct sort key that puts nodes in a deterministic pseudo-random order."""
    return F.expr(f"struct(xxhash64({node_col}, {seed}) AS rank, {node_col} AS node)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by a member node.

    Each pass merges every node into its lowest-ranked neighbour, which shrinks the graph by a
    constant factor. Each seed is used for two passes, enough to contract a star of any size;
    reseeding then keeps long paths shrinking.
    """
    mappings: list[DataFrame] = []
    while True:
        contracted = ScratchTable(
            _contract_graph(edges, seed=len(mappings) // 2), counted=F.isnotnull("src")
        )
        mappings.append(
            contracted.rows.filter("src IS NULL").select("node", "component")
        )
        edges = contracted.rows.filter("src IS NOT NULL").select("src", "dst")
        if not contracted.count:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = join(mapping, next_mapping, "component").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def with_component_totals(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Join ``totals`` to ``members`` on ``component`` and drop the join key.

    The totals are materialized so that Spark knows their size at planning time. If it switched to a
    broadcast join only after shuffling the members, a giant component would already be in a single task.
    """
    return join(members, materialize(totals), "component").drop("component")


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction pass and return the union of the node-to-component mapping and the remaining edges."""
    mapping = (
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            F.least(random_rank_key("src", seed), random_rank_key("dst", seed)).alias(
                "lower_end"
            ),
        )
        .groupBy("node")
        .agg(F.expr("min(lower_end).node AS component"))
    )
    for endpoint in ("src", "dst"):
        edges = join(
            edges,
            mapping.selectExpr(f"node AS {endpoint}", f"component AS new_{endpoint}"),
            endpoint,
        )
    contracted_edges = edges.selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    )
    return union_all([mapping, contracted_edges.filter("src <> dst").distinct()])
