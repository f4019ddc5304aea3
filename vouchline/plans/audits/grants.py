"""Reconcile granted rewards against earned rewards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join
from vouchline.plans.validation.lookups import get_grant_logs
from vouchline.plans.validation.outcomes import compute_outcomes
from vouchline.plans.validation.report import read_verdict_tables
from vouchline.plans.validation.rules import AS_OF, success_sql_excluding
from vouchline.schema import LOGS, PAID, REFUNDED

_FINDING = """
    CASE
        WHEN grants > 0 AND earned IS NULL THEN 'unknown_referral'
        WHEN grants > 0 AND NOT earned THEN 'granted_not_earned'
        WHEN grants > 1 THEN 'granted_twice'
        WHEN grants = 0 AND earned THEN 'earned_not_granted'
    END"""


def reconcile_grants(outcomes: DataFrame, cleaned_logs: DataFrame) -> DataFrame:
    """Return referrals whose grants are inconsistent with the rules, each with its first matching finding."""
    claims = outcomes.selectExpr(
        "referral_id", "reward_value", f"{success_sql_excluding('granted')} AS earned"
    )
    grants = get_grant_logs(cleaned_logs).select(
        "referral_id", "created_at", "is_reward_granted"
    )
    return (
        union_all([claims, grants])
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                earned="bool_or(earned)",
                grants="count(is_reward_granted)",
                reward_value="max(reward_value)",
                first_granted_at="min(created_at)",
            )
        )
        .withColumn("finding", F.expr(_FINDING))
        .filter("finding IS NOT NULL")
        .select("referral_id", "finding", "grants", "reward_value", "first_granted_at")
    )


def find_refunded_grants(outcomes: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each rewarded (referral, payment) pair whose payment was refunded and not paid again.

    The report validates each payment row independently, so ``passed_validation`` can still be true.
    """
    latest_time_template = "max(if(transaction_status = '{}', transaction_at, NULL))"
    refunded = (
        outcomes.filter("referee_reward_granted")
        .groupBy("referral_id", "transaction_id")
        .agg(
            *alias_columns(
                reward_value="max(reward_value)",
                passed_validation="bool_or(valid_success)",
                paid_at=latest_time_template.format(PAID),
                refunded_at=latest_time_template.format(REFUNDED),
            )
        )
        .filter("refunded_at >= coalesce(paid_at, refunded_at)")
    )
    grants = (
        get_grant_logs(logs)
        .groupBy("referral_id")
        .agg(*alias_columns(first_granted_at="min(created_at)"))
    )
    return join(refunded, grants, "referral_id")


def refunded_grants(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List rewards that were granted for refunded payments and may need to be revoked."""
    tables = read_verdict_tables(spark, data_dir)
    return find_refunded_grants(compute_outcomes(tables, as_of), tables.usable(LOGS))


def grant_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find rewards granted to unknown or undeserving referrals, granted twice, or never granted."""
    tables = read_verdict_tables(spark, data_dir)
    return reconcile_grants(compute_outcomes(tables, as_of), tables.cleaned(LOGS))
