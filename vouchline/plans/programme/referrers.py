"""Per-referrer metrics: referral volume, earned rewards and granted rewards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import truncate_to_month
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join
from vouchline.operators.ranking import top_per_key
from vouchline.plans.validation.lookups import get_grant_logs, get_latest_clubs
from vouchline.plans.validation.outcomes import compute_outcomes
from vouchline.plans.validation.report import read_verdict_tables
from vouchline.plans.validation.rules import AS_OF, VERDICT
from vouchline.schema import LOGS, MEMBERS, SUCCESS
from vouchline.sources.scratch import materialize


def build_referrer_scorecard(report: DataFrame) -> DataFrame:
    """Aggregate a validation report to one row per referrer, including those with no member record."""
    return (
        _outcome_per_referral(report)
        .groupBy("referrer_id")
        .agg(
            *alias_columns(
                referrals="count(*)",
                successes="count_if(successful)",
                valid_successes="count(earned)",
                invalid_referrals="count_if(NOT valid)",
                earned_reward="coalesce(sum(earned), 0)",
                invalid_share="count_if(NOT valid) / count(*)",
                first_referral_at="min(first_at)",
                last_referral_at="max(last_at)",
            )
        )
    )


def rank_within_clubs(
    scorecard: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` referrers per club, using the club in each referrer's latest snapshot."""
    eligible_referrers = materialize(
        scorecard.filter("valid_successes > 0")
        .join(get_latest_clubs(members), "referrer_id")
        .select("homeclub", "referrer_id", "valid_successes", "earned_reward")
    )
    club_totals = eligible_referrers.groupBy("homeclub").agg(
        F.sum("valid_successes").alias("club_successes")
    )
    order_by = [F.desc("valid_successes"), F.desc("earned_reward"), "referrer_id"]
    return (
        top_per_key(eligible_referrers, ["homeclub"], order_by, limit, "club_rank")
        .join(club_totals, "homeclub")
        .selectExpr(
            "homeclub",
            "club_rank",
            "referrer_id",
            "valid_successes",
            "earned_reward",
            "valid_successes / club_successes AS club_share",
        )
    )


def build_reward_ledger(report: DataFrame, logs: DataFrame) -> DataFrame:
    """Sum each referrer's rewards by the month they were first granted, with a running total."""
    grants = (
        get_grant_logs(logs)
        .groupBy("referral_id")
        .agg(truncate_to_month(F.min("created_at")).alias("grant_month"))
        .filter("grant_month IS NOT NULL")
    )
    granted_referrals = _outcome_per_referral(report.filter("referee_reward_granted"))
    cumulative_window = Window.partitionBy("referrer_id").orderBy("grant_month")
    return (
        join(granted_referrals, grants, "referral_id", "inner")
        .groupBy("referrer_id", "grant_month")
        .agg(
            *alias_columns(
                grants="count(*)",
                reward_total="sum(reward)",
                disputed_reward="sum(if(earned IS NULL, reward, 0))",
            )
        )
        .withColumn("running_reward", F.sum("reward_total").over(cumulative_window))
    )


def _outcome_per_referral(report: DataFrame) -> DataFrame:
    """Aggregate to one row per referrer and referral. ``earned`` is null unless it is a valid success."""
    is_successful = f"referral_status <=> '{SUCCESS}'"
    return (
        report.filter("referrer_id IS NOT NULL")
        .groupBy("referrer_id", "referral_id")
        .agg(
            *alias_columns(
                successful=f"bool_or({is_successful})",
                valid=f"bool_or({VERDICT})",
                reward="max(reward_value)",
                earned=f"max(if({is_successful} AND {VERDICT}, reward_value, NULL))",
                first_at="min(referral_at)",
                last_at="max(referral_at)",
            )
        )
    )


def referrer_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarise each referrer's volume, valid successes, invalid referrals and earned reward."""
    return build_referrer_scorecard(
        compute_outcomes(read_verdict_tables(spark, data_dir), as_of)
    )


def top_referrers_by_club(
    spark: SparkSession, data_dir: str, limit: int = 10, as_of: date = AS_OF
) -> DataFrame:
    """Rank each club's top referrers by successful referrals that passed validation."""
    tables = read_verdict_tables(spark, data_dir)
    return rank_within_clubs(
        build_referrer_scorecard(compute_outcomes(tables, as_of)),
        tables.usable(MEMBERS),
        limit,
    )


def reward_ledger(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Sum granted rewards by referrer and month, and report the amount that failed validation."""
    tables = read_verdict_tables(spark, data_dir)
    return build_reward_ledger(compute_outcomes(tables, as_of), tables.usable(LOGS))
