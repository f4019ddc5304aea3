"""Chain roots, cycles and influence scores in the referrer-to-referee graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns
from vouchline.operators.graph.components import with_component_totals
from vouchline.operators.graph.cycles import strongly_connected_components
from vouchline.operators.graph.roots import find_nearest_roots
from vouchline.operators.joins import join
from vouchline.schema import REFERRALS
from vouchline.sources.exports import read_usable
from vouchline.sources.scratch import materialize, materialize_result

# Maximum depth and per-generation decay factor of the influence score.
MAX_GENERATIONS = 20
DECAY = 0.5
_GENERATIONS_PER_CHECKPOINT = 7


def build_referral_edges(referrals: DataFrame) -> DataFrame:
    """Return the distinct referrer-to-referee edges without self-loops, materialized for reuse."""
    edges = referrals.filter("referrer_id <> referee_id")
    return materialize(
        edges.selectExpr("referrer_id AS src", "referee_id AS dst").distinct()
    )


def trace_chains(referrals: DataFrame) -> DataFrame:
    """Return each person's nearest root (someone with no referrer) and their depth from that root."""
    roots = materialize_result(
        lambda: find_nearest_roots(build_referral_edges(referrals))
    )
    return roots.selectExpr(
        "node AS person_id", "root AS root_id", "int(depth) AS depth"
    )


def find_rings(referrals: DataFrame) -> DataFrame:
    """Return the people in strongly connected components of size two or more."""
    members = materialize_result(
        lambda: strongly_connected_components(build_referral_edges(referrals))
    )
    rings = members.groupBy("component").agg(
        *alias_columns(ring_id="min(node)", ring_size="count(*)")
    )
    return with_component_totals(members, rings).withColumnRenamed("node", "person_id")


def score_influence(referrals: DataFrame) -> DataFrame:
    """Score each referrer by their direct and indirect referees.

    A referee contributes 1 plus ``DECAY`` times their own score, split equally among their referrers.
    Few referrers have a third generation, so the first two are summed once and only deeper chains are iterated.
    """
    edges = build_referral_edges(referrals)
    edge_weights = edges.groupBy("dst").agg(F.expr("1 / count(*) AS share"))
    edges = materialize(join(edges, edge_weights, "dst", "inner"))
    direct_scores = edges.groupBy("src").agg(
        *alias_columns(direct_referees="count(*)", score="sum(share)")
    )
    second_gen_scores = materialize(
        _sum_scores(_propagate_scores(direct_scores, edges))
    )
    deep_edges = materialize(
        join(edges, second_gen_scores.selectExpr("src AS dst"), "dst", "semi")
    )

    indirect_scores = second_gen_scores
    for generation in range(3, MAX_GENERATIONS + 1):
        indirect_scores = _sum_scores(
            second_gen_scores.unionByName(
                _propagate_scores(indirect_scores, deep_edges)
            )
        )
        if generation % _GENERATIONS_PER_CHECKPOINT == 0:
            indirect_scores = materialize(indirect_scores)
    return join(
        direct_scores, indirect_scores.withColumnRenamed("score", "inherited"), "src"
    ).selectExpr(
        "src AS referrer_id",
        "direct_referees",
        "score + coalesce(inherited, 0) AS influence",
    )


def _propagate_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each referee's score to their referrers, scaled by the edge weight and ``DECAY``."""
    scored_edges = join(edges, scores.selectExpr("src AS dst", "score"), "dst", "inner")
    return scored_edges.select("src", (F.expr("share * score") * DECAY).alias("score"))


def _sum_scores(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("src").agg(F.sum("score").alias("score"))


def referral_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every referred person back to the root of their referral chain."""
    return trace_chains(read_usable(spark, data_dir, REFERRALS))


def circular_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of members whose referrals form a cycle."""
    return find_rings(read_usable(spark, data_dir, REFERRALS))


def referrer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each referrer by their direct and indirect referees, up to twenty generations deep."""
    return score_influence(read_usable(spark, data_dir, REFERRALS))
