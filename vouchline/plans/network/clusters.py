"""Clusters of referrals linked by shared referee phones or transaction ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.frames import alias_columns
from vouchline.operators.graph.components import (
    connected_components,
    with_component_totals,
)
from vouchline.operators.joins import join
from vouchline.schema import REFERRALS
from vouchline.sources.exports import read_usable
from vouchline.sources.scratch import materialize


def find_clusters(referrals: DataFrame) -> DataFrame:
    """Return the referrals in connected components of size two or more, linked by phone or transaction id."""
    referral_keys = materialize(
        referrals.select(
            "referral_id", "referrer_id", "referee_phone", "transaction_id"
        )
    )
    components = connected_components(
        _build_shared_value_edges(referral_keys)
    ).withColumnRenamed("node", "referral_id")
    members = materialize(
        join(referral_keys, components, "referral_id", "inner").select(
            "component", "referral_id", "referrer_id"
        )
    )
    clusters = members.groupBy("component").agg(
        *alias_columns(
            cluster_id="min(referral_id)",
            cluster_size="count(DISTINCT referral_id)",
            cluster_referrers="count(DISTINCT referrer_id)",
        )
    )
    return with_component_totals(members.drop("referrer_id").distinct(), clusters)


def _build_shared_value_edges(referrals: DataFrame) -> DataFrame:
    """Build edges from each referral to the smallest referral id with the same phone or transaction id.

    This gives the same connected components as linking all pairs, with one edge per row and shared value.
    """
    values = referrals.selectExpr(
        "referral_id AS src",
        "stack(2, referee_phone, 'phone', transaction_id, 'payment') AS (value, kind)",
    ).filter("value IS NOT NULL")
    id_bounds = values.groupBy("value", "kind").agg(
        *alias_columns(dst="min(src)", last="max(src)")
    )
    edges = join(values, id_bounds.filter("dst < last"), ["value", "kind"], "inner")
    return materialize(edges.filter("src <> dst").select("src", "dst"))


def linked_referral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster referrals linked by shared phones or payments to detect possible abuse."""
    return find_clusters(read_usable(spark, data_dir, REFERRALS))
