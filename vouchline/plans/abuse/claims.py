"""Detect self-referrals and payments claimed by multiple referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join, mark_matches
from vouchline.plans.validation.lookups import get_grant_logs
from vouchline.schema import LOGS, MEMBERS, PAID, PAYMENTS, REFERRALS
from vouchline.sources.exports import Tables, read_tables


def find_shared_values(referrals: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in two or more distinct referrals."""
    values = referrals.groupBy(column).agg(
        *alias_columns(shared="min(referral_id) < max(referral_id)")
    )
    return values.filter("shared").select(column)


def find_shared_payments(tables: Tables) -> DataFrame:
    """Return transaction ids claimed by multiple referrals, including ids with no payment record."""
    claims = tables.usable(REFERRALS).filter("transaction_id IS NOT NULL")
    # Most payments have a single claim; filter them out before the expensive distinct counts.
    shared_claims = join(
        claims, find_shared_values(claims, "transaction_id"), "transaction_id", "semi"
    )
    shared_payments = (
        mark_matches(
            shared_claims, get_grant_logs(tables.usable(LOGS)), "referral_id", "granted"
        )
        .groupBy("transaction_id")
        .agg(
            *alias_columns(
                referrals="count(DISTINCT referral_id)",
                referrers="count(DISTINCT referrer_id)",
                first_referral_id="min((referral_at, referral_id)).referral_id",
                granted_referrals="count(DISTINCT referral_id) FILTER (WHERE granted)",
            )
        )
    )
    paid = tables.usable(PAYMENTS).filter(F.col("transaction_status") == PAID)
    return mark_matches(shared_payments, paid, "transaction_id", "is_paid")


def find_self_referrals(tables: Tables) -> DataFrame:
    """Return referrals whose referee matches the referrer by id or by any current or past phone number."""
    referrals = tables.usable(REFERRALS).filter("referrer_id IS NOT NULL")
    phones = tables.usable(MEMBERS).selectExpr(
        "user_id AS referrer_id", "phone_number AS referee_phone"
    )
    self_referred = (
        mark_matches(referrals, phones, ["referrer_id", "referee_phone"], "same_phone")
        .withColumn("same_id", F.expr("referee_id <=> referrer_id"))
        .filter("same_id OR same_phone")
        .groupBy("referral_id", "referrer_id")
        .agg(
            *alias_columns(same_id="bool_or(same_id)", same_phone="bool_or(same_phone)")
        )
    )
    return mark_matches(
        self_referred,
        get_grant_logs(tables.usable(LOGS)),
        "referral_id",
        "reward_granted",
    )


def shared_transaction_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments claimed by multiple referrals, with the earliest referral and the number rewarded."""
    return find_shared_payments(read_tables(spark, data_dir, REFERRALS, PAYMENTS, LOGS))


def self_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find self-referrals by id or phone number and flag those that were rewarded."""
    return find_self_referrals(read_tables(spark, data_dir, REFERRALS, MEMBERS, LOGS))
