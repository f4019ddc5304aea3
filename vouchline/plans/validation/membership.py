"""Point-in-time validation using each referrer's membership as of the referral time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.coercion import coerce
from vouchline.operators.cleaning import normalize_column_names
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join
from vouchline.operators.ranking import top_per_key
from vouchline.operators.sequences import as_of_join
from vouchline.plans.validation.enrichment import enrich, add_local_times
from vouchline.plans.validation.lookups import REFERRER_COLUMNS, Lookups
from vouchline.plans.validation.rules import DEFAULT_POLICY, apply_rules
from vouchline.schema import (
    MEMBERS,
    REFERRALS,
    REPORT_COLUMNS,
    SNAPSHOT_TIMES,
    ColumnKind,
)
from vouchline.sources.exports import Tables, read_table, read_tables

_MEMBERSHIP = """
    CASE
        WHEN snapshot_id IS NULL THEN 'unknown'
        WHEN referrer_is_deleted THEN 'deleted'
        WHEN membership_active THEN 'active'
        ELSE 'expired'
    END"""


def build_timestamped_snapshots(
    members: DataFrame, raw_snapshot_times: DataFrame
) -> DataFrame:
    """Return one snapshot per member and ``snapshot_at``, the earliest timestamp recorded for the snapshot id.

    Snapshots without a timestamp are dropped. Ties on the timestamp prefer the highest id, then the
    latest expiry, then a snapshot flagged as deleted.
    """
    raw_snapshot_times = normalize_column_names(raw_snapshot_times)
    snapshot_id, snapshot_at = (
        coerce(F.col(name), raw_snapshot_times.schema[name].dataType, kind)
        for name, kind in (
            ("user_log_id", ColumnKind.WHOLE_NUMBER),
            ("snapshot_at", ColumnKind.TIME),
        )
    )
    snapshot_times = (
        raw_snapshot_times.groupBy(snapshot_id.alias("id"))
        .agg(F.min(snapshot_at).alias("snapshot_at"))
        .dropna()
    )
    snapshots = join(members, snapshot_times, "id", "inner").selectExpr(
        *REFERRER_COLUMNS, "id AS snapshot_id", "snapshot_at"
    )
    tie_breakers = (
        "snapshot_id",
        "referrer_membership_expired",
        "referrer_is_deleted",
        "referrer_timezone",
    )
    return top_per_key(
        snapshots,
        ["referrer_id", "snapshot_at"],
        [*map(F.desc, tie_breakers)],
        1,
        "rank",
    ).drop("rank")


def build_report_at_referral_time(
    tables: Tables, raw_snapshot_times: DataFrame
) -> DataFrame:
    """Build the report as of each referral's date, using the referrer's latest snapshot at or before the referral."""
    lookup_keys = (
        tables.usable(REFERRALS)
        .select("referrer_id", "referral_at")
        .dropna()
        .distinct()
    )
    snapshots = build_timestamped_snapshots(tables.usable(MEMBERS), raw_snapshot_times)
    as_of_snapshots = as_of_join(
        lookup_keys, snapshots, "referrer_id", at="referral_at", since="snapshot_at"
    )
    lookups = replace(
        Lookups.of_all_versions(tables),
        referrers=as_of_snapshots.filter("version IS NOT NULL").select(
            "referral_at", "version.*"
        ),
        keys_with_few_matches=frozenset({"referrer_id"}),
    )
    enriched = enrich(tables.cleaned(REFERRALS), lookups, DEFAULT_POLICY.lead_key)
    validated = apply_rules(
        add_local_times(enriched, DEFAULT_POLICY.default_zone), as_of=None
    )
    return validated.select(
        *REPORT_COLUMNS,
        "snapshot_id",
        "snapshot_at",
        *alias_columns(membership=_MEMBERSHIP),
    )


def membership_at_referral_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every referral against its referrer's membership as of the referral time."""
    return build_report_at_referral_time(
        read_tables(spark, data_dir), read_table(spark, data_dir, SNAPSHOT_TIMES)
    )
