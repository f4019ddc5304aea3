"""Enrich referrals with the columns the rules need and convert their timestamps to local time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.functions.clock import resolve_timezone, to_local_time, truncate_to_month
from vouchline.operators.joins import join, skew_join, mark_matches
from vouchline.plans.validation.lookups import Lookups
from vouchline.plans.validation.rules import DEFAULT_POLICY, Policy, apply_rules
from vouchline.schema import DRAFT_TRANSACTION, LEAD, RAW_COLUMNS, REFERRALS, SIGN_UP

# The expiry assumed for a referrer who is not a known member.
UNKNOWN_EXPIRY = "1900-01-01"

_SOURCE_CATEGORY = f"""
    CASE referral_source
        WHEN '{SIGN_UP}' THEN 'Online'
        WHEN '{DRAFT_TRANSACTION}' THEN 'Offline'
        WHEN '{LEAD}' THEN lead.source_category
    END"""
_ZONE_SOURCE = """
    CASE
        WHEN timezone_transaction IS NOT NULL THEN 'transaction'
        WHEN lead_matched THEN 'lead'
        WHEN referrer_timezone IS NOT NULL THEN 'referrer'
        ELSE 'default'
    END"""
# For each join key, the condition under which a row takes its timezone from that lookup.
_NEEDS_ZONE = {
    "referral_id": f"timezone_transaction IS NULL AND referral_source = '{LEAD}'",
    "referrer_id": f"timezone_transaction IS NULL AND (referral_source <> '{LEAD}' OR lead IS NULL)",
}


def enrich(
    referrals: DataFrame,
    lookups: Lookups,
    lead_key: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Join referrals to the lookups, returning one row per referral row and combination of matches.

    Missing values get conservative defaults: no reward, no grant, and a referrer who is both deleted
    and expired. ``lead_key`` is the column that joins a lead referral to its lead. Input columns
    outside the referral schema are dropped unless listed in ``passthrough_columns``.
    """
    df = referrals.select(*RAW_COLUMNS[REFERRALS], *passthrough_columns)
    log_sources = lookups.log_sources
    # If the lead key comes from the logs, shuffle the narrow log rows rather than the referrals.
    if lead_key in df.columns:
        df = lookups.with_lead(df, lead_key)
    elif "lead" not in log_sources.columns:
        log_sources = lookups.with_lead(log_sources, lead_key)
    df = join(df, lookups.statuses, "user_referral_status_id")
    df = join(df, lookups.rewards, "referral_reward_id", scatter_by="referral_at")
    df = mark_matches(
        df,
        lookups.grants,
        "referral_id",
        "referee_reward_granted",
        scatter_by="referral_at",
    )
    # The two joins on referral_id share one shuffle. Fan-out joins run last.
    lookups_by_key = lookups.by_key | {"referral_id": log_sources}
    fan_out_keys = lookups.fanning()
    for key in sorted(
        lookups_by_key,
        key=lambda key: (
            key in fan_out_keys,
            "needs_zone" in lookups_by_key[key].columns,
        ),
    ):
        if key in fan_out_keys:
            df = skew_join(
                df,
                lookups_by_key[key],
                key,
                scatter_by="referral_at",
                fanning=fan_out_keys[key],
            )
            continue
        # Merged matches may apply only to one referral time, or only to rows with or without a timezone.
        extra_keys = [
            name
            for name in ("referral_at", "needs_zone")
            if name in lookups_by_key[key].columns
        ]
        if "needs_zone" in extra_keys:
            df = df.withColumn("needs_zone", F.expr(_NEEDS_ZONE[key]))
        df = join(df, lookups_by_key[key], [key, *extra_keys], scatter_by="referral_at")
    return df.withColumns(
        {
            "reward_value": F.expr("coalesce(reward_value, 0)"),
            "referrer_is_deleted": F.expr("coalesce(referrer_is_deleted, true)"),
            "referrer_membership_expired": F.expr(
                f"coalesce(referrer_membership_expired, TIMESTAMP_NTZ '{UNKNOWN_EXPIRY}')"
            ),
            "lead_matched": F.expr(f"referral_source = '{LEAD}' AND lead IS NOT NULL"),
            "lead_timezone": F.expr(
                f"if(referral_source = '{LEAD}', lead.timezone_location, NULL)"
            ),
            "referral_source_category": F.expr(_SOURCE_CATEGORY),
        }
    )


def add_local_times(enriched: DataFrame, default_zone: str) -> DataFrame:
    """Add each row's effective timezone and its local referral and payment timestamps and months.

    Timezone precedence is payment, lead, referrer, then ``default_zone``. An empty or unknown
    timezone does not fall back to the next one; it leaves the local times null.
    """
    zone_origin = F.col("zone_origin")
    effective_zone = (
        F.when(zone_origin == "transaction", F.col("timezone_transaction"))
        .when(zone_origin == "lead", F.col("lead_timezone"))
        .when(zone_origin == "referrer", F.col("referrer_timezone"))
        .otherwise(default_zone)
    )
    payment_zone = F.when(zone_origin == "transaction", F.col("_zone")).otherwise("UTC")
    return (
        enriched.withColumn("zone_origin", F.expr(_ZONE_SOURCE))
        .withColumn("effective_timezone", effective_zone)
        .withColumn("_zone", resolve_timezone("effective_timezone"))
        .withColumns(
            {
                "local_referral_at": to_local_time(
                    F.col("referral_at"), F.col("_zone")
                ),
                "local_transaction_at": to_local_time(
                    F.col("transaction_at"), payment_zone
                ),
            }
        )
        .withColumns(
            {
                "referral_month": truncate_to_month(F.col("local_referral_at")),
                "transaction_month": truncate_to_month(F.col("local_transaction_at")),
            }
        )
        .drop("_zone")
    )


def validate_with_lookups(
    referrals: DataFrame, lookups: Lookups, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Enrich cleaned referral rows, add local times and apply the validation rules."""
    enriched = enrich(referrals, lookups, policy.lead_key)
    return apply_rules(add_local_times(enriched, policy.default_zone), policy.as_of)
