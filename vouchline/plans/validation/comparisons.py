"""Compare verdicts across as-of dates, timezones, lead join keys and the legacy behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.numbers import sum_where
from vouchline.operators.frames import (
    filter_without_pushdown,
    create_literal_df,
    alias_columns,
    union_all,
)
from vouchline.operators.joins import join, skew_join
from vouchline.plans.validation.clock_pairs import compare_utc_and_local
from vouchline.plans.validation.lookups import Lookups, get_first_lead_entries
from vouchline.plans.validation.outcomes import (
    validate_with_merged_lookups,
    merge_equivalent_matches,
)
from vouchline.plans.validation.report import legacy_drops_rewards, read_verdict_tables
from vouchline.plans.validation.rules import (
    AS_OF,
    VERDICT,
    apply_rules,
    success_sql_excluding,
)
from vouchline.schema import LEAD, LEADS, LOGS, PAYMENTS, REFERRALS
from vouchline.sources.exports import Tables, read_tables

# The default as-of date and the same day of the six months before and after it.
AS_OF_DATES = (
    *(date(2025, month, 9) for month in range(6, 13)),
    *(date(2026, month, 9) for month in range(1, 7)),
)


def compare_as_of_dates(
    tables: Tables, dates: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Aggregate valid rows, valid successes and rewards per as-of date in a single validation pass.

    Only successful referrals depend on the date, through the referrer's membership expiry. All other
    valid rows are pre-aggregated into one row with a null referral id that passes on every date.
    """
    merged_lookups = merge_equivalent_matches(Lookups.of_all_versions(tables), dates)
    validated = validate_with_merged_lookups(tables, merged_lookups, min(dates))
    flagged = validated.withColumn(
        "dated", F.expr(success_sql_excluding("membership_active"))
    )
    candidates = (
        filter_without_pushdown(flagged, F.expr(f"dated OR {VERDICT}"))
        .groupBy(
            *alias_columns(
                success_id="if(dated, referral_id, NULL)",
                expiry="if(dated, date(referrer_membership_expired), NULL)",
            )
        )
        .agg(*alias_columns(row_count="sum(copies)", reward="max(reward_value)"))
    )
    valid_by_date = (
        candidates.withColumn("as_of", F.explode(F.lit(sorted(set(dates)))))
        .filter("success_id IS NULL OR expiry >= as_of")
        .groupBy("as_of", "success_id")
        .agg(*alias_columns(row_count="sum(row_count)", reward="max(reward)"))
    )
    date_spine = create_literal_df(
        validated.sparkSession,
        [{"as_of": day, "row_count": 0, "reward": 0} for day in dates],
        "as_of date, row_count bigint, reward bigint",
    )
    return (
        union_all([valid_by_date, date_spine])
        .groupBy("as_of")
        .agg(
            *alias_columns(
                valid_rows="sum(row_count)",
                valid_successes="count(success_id)",
                reward_total="sum(reward)",
            )
        )
    )


def compare_with_legacy(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return the referrals whose total or valid row count differs under ``Policy.legacy``.

    Both reports share one set of joins. Legacy reports do not distinguish referrer rows that differ
    only in the deleted flag, so only one row of each such pair is marked ``in_legacy``.
    """
    lookups = Lookups.of_all_versions(tables)
    group_columns = ["referrer_id", "referrer_membership_expired", "referrer_timezone"]
    referrers = (
        lookups.referrers.groupBy(*group_columns)
        .agg(
            *alias_columns(
                least="min(referrer_is_deleted)", most="max(referrer_is_deleted)"
            )
        )
        .withColumn(
            "referrer_is_deleted", F.expr("explode(array_distinct(array(least, most)))")
        )
        .selectExpr(
            *group_columns,
            "referrer_is_deleted",
            "referrer_is_deleted = least AS in_legacy",
        )
    )
    merged_lookups = merge_equivalent_matches(
        replace(lookups, referrers=referrers), [as_of]
    )
    current_results = validate_with_merged_lookups(tables, merged_lookups, as_of)
    legacy_inputs = current_results.withColumns(
        {
            "valid_now": F.col(VERDICT),
            "referrer_is_deleted": F.expr("in_legacy IS NULL"),
            "in_legacy": F.expr("in_legacy IS NOT FALSE"),
            "reward_value": (
                F.lit(0) if legacy_drops_rewards(tables) else F.col("reward_value")
            ),
        }
    )
    return (
        apply_rules(legacy_inputs, as_of)
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                report_rows=sum_where("copies"),
                valid_rows=sum_where("copies", where="valid_now"),
                legacy_report_rows=sum_where("copies", where="in_legacy"),
                legacy_valid_rows=sum_where("copies", where=f"in_legacy AND {VERDICT}"),
            )
        )
        .filter("report_rows <> legacy_report_rows OR valid_rows <> legacy_valid_rows")
    )


def compare_lead_keys(tables: Tables) -> DataFrame:
    """Look up each lead referral's source category by both its logged source and its referee id."""
    referrals = tables.usable(REFERRALS).filter(F.col("referral_source") == LEAD)
    log_sources = tables.usable(LOGS).selectExpr(
        "user_referral_id AS referral_id", "source_transaction_id"
    )
    df = skew_join(
        referrals.select("referral_id", "referee_id").distinct(),
        log_sources.distinct(),
        "referral_id",
    )
    leads = get_first_lead_entries(tables.usable(LEADS))
    for match_type, join_key in (
        ("log", "source_transaction_id"),
        ("referee", "referee_id"),
    ):
        lead_lookup = leads.selectExpr(
            f"lead_id AS {join_key}",
            f"source_category AS category_by_{match_type}",
            f"true AS by_{match_type}",
        )
        df = join(df, lead_lookup, join_key, scatter_by="referral_id")
    matched_by = (
        F.when(F.expr("by_log AND by_referee"), "both")
        .when(F.col("by_log"), "log")
        .when(F.col("by_referee"), "referee")
        .otherwise("neither")
    )
    return df.withColumn("matched_by", matched_by).drop("by_log", "by_referee")


def as_of_sensitivity(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Show how valid referrals and their rewards decline as memberships are evaluated at later dates."""
    return compare_as_of_dates(read_verdict_tables(spark, data_dir), dates)


def legacy_verdict_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the referrals misreported by legacy reports, which dropped reward values and deleted flags."""
    return compare_with_legacy(read_verdict_tables(spark, data_dir))


def timezone_sensitive_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrals whose time checks depend on a month boundary, offset transition or invalid timezone."""
    tables = read_tables(spark, data_dir, REFERRALS, PAYMENTS)
    return compare_utc_and_local(tables.usable(REFERRALS), tables.usable(PAYMENTS))


def lead_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the two candidate join keys matches each lead referral to its lead."""
    return compare_lead_keys(read_tables(spark, data_dir, REFERRALS, LOGS, LEADS))
