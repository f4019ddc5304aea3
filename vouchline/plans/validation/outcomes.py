"""Validation outcomes for jobs that aggregate the report rather than list its rows.

The report repeats a referral for every log source, referrer snapshot and payment it matches, so a retry
storm, a frequently updated member or a placeholder id causes fan-out. Few of those matches can change
an outcome, so equivalent ones are merged and counted before the join.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.functions.clock import timezone_or_unknown
from vouchline.operators.joins import join
from vouchline.operators.skew import SkewLimits, find_frequent_keys
from vouchline.plans.validation.enrichment import validate_with_lookups
from vouchline.plans.validation.lookups import Lookups
from vouchline.plans.validation.rules import AS_OF, Policy
from vouchline.plans.validation.shared_payments import merge_payments_by_referral_time
from vouchline.schema import LEADS, PAYMENTS, REFERRALS
from vouchline.sources.exports import Tables
from vouchline.sources.scratch import ScratchTable


def merge_equivalent_matches(
    lookups: Lookups, dates: Collection[date], *, zones: bool = False
) -> Lookups:
    """Merge lookup rows that produce the same outcome, counting them in ``snapshots`` and ``log_sources``.

    A referrer's expiry is rounded down to the nearest of the as-of ``dates``. Referrer and lead timezones
    affect only local months, never verdicts. If ``zones`` is true, they are kept for rows that have no
    other timezone source, and all unknown timezones are treated as equal.
    """
    expiry = F.col("referrer_membership_expired")
    cutoffs = [F.lit(day).cast("timestamp_ntz") for day in sorted(dates, reverse=True)]
    rounded_expiry = F.coalesce(
        *(F.when(expiry >= cutoff, cutoff) for cutoff in cutoffs)
    )
    referrers = lookups.referrers.withColumn(
        "referrer_membership_expired", rounded_expiry
    )
    log_sources = lookups.with_lead(
        lookups.log_sources, "source_transaction_id"
    ).select("referral_id", "lead")
    log_sources = log_sources.withColumns(
        {
            "zone": F.col("lead.timezone_location"),
            "lead": F.col("lead").dropFields("timezone_location"),
        }
    )
    log_sources = _counted(log_sources, "log_sources", "zone", zones)
    lead = F.col("lead").withField("timezone_location", F.col("zone"))
    return replace(
        lookups,
        referrers=_counted(referrers, "snapshots", "referrer_timezone", zones),
        log_sources=log_sources.withColumn("lead", lead).drop("zone"),
        keys_with_few_matches=frozenset({"referrer_id", "referral_id"}),
    )


def validate_with_merged_lookups(
    tables: Tables, merged_lookups: Lookups, as_of: date
) -> DataFrame:
    """Validate the cleaned referrals against merged lookups. Each row represents ``copies`` report rows."""
    validated = validate_with_lookups(
        tables.cleaned(REFERRALS),
        _merge_payments(tables, merged_lookups),
        Policy(as_of=as_of),
    )
    copies_sql = (
        "coalesce(snapshots, 1) * coalesce(log_sources, 1) * coalesce(payments, 1)"
    )
    return validated.withColumn("copies", F.expr(copies_sql))


def count_outcomes(
    tables: Tables, as_of: date = AS_OF, *, zones: bool = False
) -> DataFrame:
    """Return all outcomes for each referral row, with the matching report row count in ``copies``."""
    merged_lookups = merge_equivalent_matches(
        Lookups.of_all_versions(tables), [as_of], zones=zones
    )
    return validate_with_merged_lookups(tables, merged_lookups, as_of)


def compute_outcomes(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return all outcomes for each referral, for jobs that do not need report row counts.

    Referral rows are not deduplicated, which avoids the widest shuffle. Log sources are joined only
    if the leads table is present.
    """
    merged_lookups = merge_equivalent_matches(Lookups.of_all_versions(tables), [as_of])
    if LEADS not in tables.names:
        merged_lookups = replace(
            merged_lookups, log_sources=merged_lookups.log_sources.limit(0)
        )
    return validate_with_lookups(
        tables.usable(REFERRALS),
        _merge_payments(tables, merged_lookups),
        Policy(as_of=as_of),
    )


def _merge_payments(tables: Tables, lookups: Lookups) -> Lookups:
    """Merge equivalent payments for hot transaction ids, storing each row's payment count in ``payments``."""
    key = "transaction_id"
    threshold = SkewLimits.of(tables.spark).paired_rows
    payments = lookups.payments.withColumn("payments", F.lit(1))
    hot_keys = ScratchTable(
        find_frequent_keys(tables.typed(PAYMENTS), [key], threshold).select(key)
    )
    if hot_keys.count:
        referral_keys = tables.usable(REFERRALS).select(key, "referral_at")
        regular_payments = join(
            join(referral_keys, hot_keys.rows, key, "anti").distinct(),
            payments,
            key,
            "inner",
        )
        merged_payments = merge_payments_by_referral_time(
            *(join(df, hot_keys.rows, key, "semi") for df in (referral_keys, payments))
        )
        payments = regular_payments.unionByName(merged_payments)
    return replace(
        lookups,
        payments=payments,
        keys_with_few_matches=lookups.keys_with_few_matches | {key},
    )


def _counted(df: DataFrame, name: str, zone: str, keep_zones: bool) -> DataFrame:
    """Count duplicate rows into the column ``name``, ignoring the timezone column ``zone``.

    If ``keep_zones`` is true, also emit per-timezone counts, flagged with ``needs_zone``.
    """
    zone_value = F.lit(None).cast("string")
    if keep_zones:
        df = df.withColumn("needs_zone", F.explode(F.lit([False, True])))
        zone_value = F.when(F.col("needs_zone"), timezone_or_unknown(zone))
    return (
        df.withColumn(zone, zone_value)
        .groupBy(*df.columns)
        .agg(F.count("*").alias(name))
    )
