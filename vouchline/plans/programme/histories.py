"""Change histories derived from member and lead snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns
from vouchline.operators.sequences import add_sequence_columns
from vouchline.operators.skew import apply_per_key
from vouchline.schema import LEADS, MEMBERS
from vouchline.sources.exports import read_usable

MEMBER_STATE = (
    "homeclub",
    "timezone_homeclub",
    "membership_expired_date",
    "is_deleted",
)


def collapse_snapshots(members: DataFrame) -> DataFrame:
    """Merge each member's consecutive distinct snapshots with the same ``MEMBER_STATE`` into one version."""

    def build_versions(df: DataFrame, is_skewed: bool) -> DataFrame:
        snapshots = df.distinct().select("user_id", "id", *MEMBER_STATE)
        runs = add_sequence_columns(
            snapshots,
            "user_id",
            ["id", *MEMBER_STATE],
            state=MEMBER_STATE,
            crowded=is_skewed,
        )
        return runs.groupBy(
            "user_id", F.col("run_no").alias("version_no"), *MEMBER_STATE
        ).agg(
            *alias_columns(
                first_id="min(id)",
                last_id="max(id)",
                snapshots="count(*)",
                is_current="bool_or(is_last)",
            )
        )

    return apply_per_key(members, "user_id", build_versions)


def count_status_moves(leads: DataFrame) -> DataFrame:
    """Count lead transitions between each pair of statuses; an initial status has a null ``from_status``."""

    def count_transitions_per_lead(df: DataFrame, is_skewed: bool) -> DataFrame:
        order_by = ["id", "current_status"]
        return (
            add_sequence_columns(
                df.distinct(),
                "lead_id",
                order_by,
                state=["current_status"],
                crowded=is_skewed,
            )
            .filter("NOT previous.current_status <=> current_status")
            .groupBy(
                "lead_id",
                *alias_columns(
                    from_status="previous.current_status", to_status="current_status"
                ),
            )
            .count()
        )

    # This window runs over aggregated counts, so each partition has only one row per target status.
    total_transitions = F.sum("moves").over(Window.partitionBy("from_status"))
    return (
        apply_per_key(
            leads.select("lead_id", "id", "current_status").dropna(),
            "lead_id",
            count_transitions_per_lead,
        )
        .groupBy("from_status", "to_status")
        .agg(*alias_columns(moves="sum(count)", leads="count(*)"))
        .withColumn("move_share", F.col("moves") / total_transitions)
    )


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse member snapshots into a change history with one current version per member."""
    return collapse_snapshots(read_usable(spark, data_dir, MEMBERS))


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive lead statuses."""
    return count_status_moves(read_usable(spark, data_dir, LEADS))
