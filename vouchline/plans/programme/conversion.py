"""Referral conversion metrics: funnel counts, time to payment and referred share by club."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.clock import (
    resolve_timezone,
    to_local_time,
    truncate_to_month,
    seconds_between,
    truncate_to_week,
)
from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join, mark_matches
from vouchline.operators.sequences import add_sequence_columns, add_next_event_time
from vouchline.operators.skew import is_small
from vouchline.plans.validation.outcomes import compute_outcomes
from vouchline.plans.validation.rules import AS_OF, VERDICT
from vouchline.schema import NEW_MEMBERSHIP, PAID, PAYMENTS, REFERRALS, SUCCESS
from vouchline.sources.exports import read_tables
from vouchline.sources.scratch import materialize

# Funnel stages after submission. A row reaches a stage if it meets that condition and all earlier ones.
FUNNEL_STAGES = {
    "with_transaction": "transaction_id IS NOT NULL",
    "paid": f"transaction_status = '{PAID}'",
    "successful": f"referral_status = '{SUCCESS}'",
    "granted": "referee_reward_granted",
    "valid_successes": VERDICT,
}
_GROUPING_LEVELS = ["month_category", "month", "category", "total"]
_PAID_WITHIN_DAYS = {"paid_1_day": 1, "paid_7_days": 7, "paid_30_days": 30}
_SECONDS_PER_DAY = 24 * 60 * 60


def count_funnel(report: DataFrame) -> DataFrame:
    """Count distinct referrals at each funnel stage by UTC month and source category, with subtotals.

    Aggregating each referral to its highest stage per group first replaces six distinct counts
    with regular counts.
    """
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {stage}"
        for stage, condition in enumerate(FUNNEL_STAGES.values())
    )
    month = "referral_month"
    category = "referral_source_category"
    grouping_sets = [(month, category), (month,), (category,), ()]
    stage_counts = {
        name: f"count_if(stage > {index})" for index, name in enumerate(FUNNEL_STAGES)
    }
    return (
        report.withColumn(month, truncate_to_month(F.col("referral_at")))
        .withColumn(
            "stage", F.expr(f"CASE {when_clauses} ELSE {len(FUNNEL_STAGES)} END")
        )
        .groupingSets(
            [("referral_id", *group) for group in grouping_sets],
            "referral_id",
            month,
            category,
        )
        .agg(
            *alias_columns(
                grain=F.lit(_GROUPING_LEVELS)[F.grouping_id()], stage="max(stage)"
            )
        )
        .groupBy("grain", month, category)
        .agg(*alias_columns(referrals="count(*)", **stage_counts))
    )


def compute_referred_share(payments: DataFrame, referrals: DataFrame) -> DataFrame:
    """Count new paid memberships by club and local month, with the number and share that were referred."""
    local_paid_at = to_local_time(
        F.col("transaction_at"), resolve_timezone("timezone_transaction")
    )
    memberships = (
        payments.filter(
            f"transaction_status = '{PAID}' AND transaction_type = '{NEW_MEMBERSHIP}'"
        )
        .select(
            "transaction_id",
            "transaction_location",
            truncate_to_month(local_paid_at).alias("local_month"),
        )
        .distinct()
    )
    return (
        mark_matches(memberships, referrals, "transaction_id", "is_referred")
        .groupBy("transaction_location", "local_month")
        .agg(
            *alias_columns(new_memberships="count(*)", referred="count_if(is_referred)")
        )
        .withColumn("referred_share", F.expr("referred / new_memberships"))
    )


def compute_cohort_conversion(referrals: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each weekly cohort's paid counts by conversion window and exact median time to payment."""
    referral_starts = materialize(
        referrals.groupBy("referral_id")
        .agg(F.min("referral_at").alias("started_at"))
        .withColumn("cohort_week", truncate_to_week(F.col("started_at")))
    )
    lags = materialize(_first_payment_lags(referral_starts, referrals, payments))
    paid_within = {
        name: f"count_if(lag <= {days * _SECONDS_PER_DAY})"
        for name, days in _PAID_WITHIN_DAYS.items()
    }
    return (
        union_all([referral_starts, lags, _middle_lags(lags)])
        .groupBy("cohort_week")
        .agg(
            *alias_columns(
                referrals="count(started_at)", paid="count(lag)", **paid_within
            ),
            F.avg("middle_lag").cast("double").alias("median_lag_seconds"),
        )
    )


def _first_payment_lags(
    referral_starts: DataFrame, referrals: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the seconds from each referral's start to its first subsequent payment, if any."""
    paid_transactions = payments.filter(F.col("transaction_status") == PAID)
    referral_txns = join(
        referrals.select("referral_id", "transaction_id").dropna(),
        referral_starts,
        "referral_id",
    )
    return (
        add_next_event_time(
            materialize(referral_txns),
            paid_transactions,
            "transaction_id",
            "started_at",
            "transaction_at",
        )
        .filter("transaction_at IS NOT NULL")
        .groupBy("cohort_week", "referral_id")
        .agg(
            F.min(seconds_between(F.col("started_at"), F.col("transaction_at"))).alias(
                "lag"
            )
        )
    )


def _middle_lags(lags: DataFrame) -> DataFrame:
    """Return each cohort's one or two middle lags. ``median`` would buffer a whole cohort in one task."""
    ranked = add_sequence_columns(
        lags, "cohort_week", ["lag", "referral_id"], crowded=not is_small(lags)
    )
    return (
        join(ranked, lags.groupBy("cohort_week").count(), "cohort_week", "inner")
        .filter("run_no IN ((count + 1) DIV 2, count DIV 2 + 1)")
        .selectExpr("cohort_week", "lag AS middle_lag")
    )


def referral_funnel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count referrals at each stage from submission to valid success, by month and source."""
    return count_funnel(compute_outcomes(read_tables(spark, data_dir), as_of))


def club_referred_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each club's new paid memberships that came from a referral."""
    tables = read_tables(spark, data_dir, PAYMENTS, REFERRALS)
    return compute_referred_share(tables.usable(PAYMENTS), tables.usable(REFERRALS))


def conversion_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure conversion to first payment for weekly referral cohorts."""
    tables = read_tables(spark, data_dir, REFERRALS, PAYMENTS)
    return compute_cohort_conversion(tables.usable(REFERRALS), tables.usable(PAYMENTS))
