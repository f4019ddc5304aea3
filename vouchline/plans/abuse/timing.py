"""Detect repeat referees and bursts of referrals from a single referrer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import time_bucket_index, seconds_between
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join
from vouchline.operators.sequences import add_sequence_columns
from vouchline.operators.skew import apply_per_key
from vouchline.schema import REFERRALS
from vouchline.sources.exports import read_usable

BURST_SECONDS = 3600
BURST_SIZE = 5


def find_repeat_referees(referrals: DataFrame) -> DataFrame:
    """Return each repeat referral of a phone number, linked to the previous and first referrals."""

    def number_attempts(df: DataFrame, is_skewed: bool) -> DataFrame:
        deduplicated = _deduplicate_referrals(df, "referee_phone")
        return add_sequence_columns(
            deduplicated,
            "referee_phone",
            ["referral_at", "referral_id"],
            crowded=is_skewed,
        )

    df = referrals.select("referee_phone", "referral_id", "referral_at")
    attempts = apply_per_key(df, "referee_phone", number_attempts)
    gap_seconds = seconds_between(F.col("previous.referral_at"), F.col("referral_at"))
    return attempts.filter("run_no > 1").select(
        "referee_phone",
        "referral_id",
        *alias_columns(
            attempt_no="run_no",
            previous_referral_id="previous.referral_id",
            first_referral_id="first.referral_id",
            seconds_since_previous=gap_seconds.cast("bigint"),
        ),
    )


def find_bursts(referrals: DataFrame, size: int = BURST_SIZE) -> DataFrame:
    """Return referrals whose referrer made at least ``size`` referrals in the trailing hour."""

    def filter_bursts(df: DataFrame, _is_skewed: bool) -> DataFrame:
        deduplicated = _deduplicate_referrals(df, "referrer_id")
        burst_counts = _count_in_trailing_hour(deduplicated).filter(
            F.col("referrals_in_hour") >= size
        )
        return join(deduplicated, burst_counts, ["referrer_id", "referral_at"], "inner")

    return apply_per_key(
        referrals.select("referrer_id", "referral_id", "referral_at"),
        "referrer_id",
        filter_bursts,
    )


def _count_in_trailing_hour(referrals: DataFrame) -> DataFrame:
    """Count referrals in the trailing hour for each referrer and referral timestamp.

    The trailing hour spans the start of the current hourly bucket and the end of the previous one.
    Each referral emits an entry event and an exit event one hour later, so running sums within each
    bucket give the count. This partitions high-volume referrers by hour and, unlike a sliding window
    frame, the cost does not grow with burst size.
    """
    exit_time_sql = f"referral_at + INTERVAL {BURST_SECONDS} SECONDS"
    events_sql = (
        f"stack(2, referral_at, true, {exit_time_sql}, false) AS (referral_at, enters)"
    )
    running_window = Window.partitionBy("referrer_id", "hour").orderBy("referral_at")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expired_count = F.sum("leaving").over(running_window) - F.col("leaving")
    trailing_count = (
        F.sum("entering").over(running_window)
        + F.sum("leaving").over(bucket_window)
        - expired_count
    )
    return (
        referrals.selectExpr("referrer_id", events_sql)
        .groupBy("referrer_id", "referral_at")
        .agg(
            *alias_columns(entering="count_if(enters)", leaving="count_if(NOT enters)")
        )
        .withColumn("hour", time_bucket_index(F.col("referral_at"), BURST_SECONDS))
        .withColumn("referrals_in_hour", trailing_count)
        .filter("entering > 0")
        .select("referrer_id", "referral_at", "referrals_in_hour")
    )


def _deduplicate_referrals(referrals: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` and ``referral_id``, keeping the earliest ``referral_at``."""
    return referrals.groupBy(key, "referral_id").agg(
        F.min("referral_at").alias("referral_at")
    )


def repeat_referees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who were referred more than once, linking each repeat to the previous referral."""
    return find_repeat_referees(read_usable(spark, data_dir, REFERRALS))


def referral_bursts(
    spark: SparkSession, data_dir: str, size: int = BURST_SIZE
) -> DataFrame:
    """Find referrals whose referrer submitted at least ``size`` (default five) in the trailing hour."""
    return find_bursts(read_usable(spark, data_dir, REFERRALS), size)
