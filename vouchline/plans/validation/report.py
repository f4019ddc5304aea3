"""Build the referral validation report and its intermediate tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.coercion import read_text
from vouchline.functions.compact import compact, expand, recode_columns
from vouchline.functions.numbers import sum_where
from vouchline.operators.frames import create_literal_df, alias_columns, union_all
from vouchline.operators.ranking import latest_per_key
from vouchline.plans.validation.enrichment import enrich, validate_with_lookups
from vouchline.plans.validation.lookups import Lookups
from vouchline.plans.validation.outcomes import count_outcomes
from vouchline.plans.validation.rules import (
    AS_OF,
    DEFAULT_POLICY,
    RULES,
    VERDICT,
    Policy,
)
from vouchline.schema import (
    LEADS,
    LOGS,
    MEMBERS,
    PAYMENTS,
    RAW_COLUMNS,
    REFERRALS,
    REPORT_COLUMNS,
    REWARDS,
    STATUSES,
    to_ddl,
)
from vouchline.sources.exports import CleanedTables, Tables, read_tables
from vouchline.sources.report_csv import read_report_text, write_report_csv
from vouchline.sources.scratch import ScratchScope, resolve_output_folder

# Columns that validation requires in each table.
REQUIRED_COLUMNS = {
    REFERRALS: tuple(RAW_COLUMNS[REFERRALS]),
    LOGS: ("user_referral_id", "source_transaction_id", "is_reward_granted"),
    PAYMENTS: tuple(
        name for name in RAW_COLUMNS[PAYMENTS] if name != "transaction_location"
    ),
    MEMBERS: ("user_id", "timezone_homeclub", "membership_expired_date", "is_deleted"),
    LEADS: ("lead_id", "source_category", "timezone_location"),
    REWARDS: ("id", "reward_value"),
    STATUSES: ("id", "description"),
}
# String columns that validation only uses as join keys or passes through.
_ID_COLUMNS = {
    REFERRALS: ("referral_id", "referrer_id", "referee_id", "transaction_id"),
    LOGS: ("user_referral_id", "source_transaction_id"),
    PAYMENTS: ("transaction_id",),
    MEMBERS: ("user_id",),
    LEADS: ("lead_id",),
}


def require_inputs(tables: Tables) -> None:
    """Raise ``ValueError`` if there are no usable referrals or a required column is missing."""
    if REFERRALS not in tables.names:
        raise ValueError(f"validation needs the table {REFERRALS}")
    for table_name, required_columns in REQUIRED_COLUMNS.items():
        actual_columns = tables.raw(table_name).columns
        missing_columns = [
            name for name in required_columns if name not in actual_columns
        ]
        if missing_columns:
            raise ValueError(
                f"{table_name} lacks the columns {', '.join(missing_columns)}"
            )
    # ``isEmpty`` would launch a task for every split here, while ``take`` stops at the first non-empty one.
    if not tables.usable(REFERRALS).select("user_referral_status_id").take(1):
        raise ValueError(f"{REFERRALS} has no usable rows")


def legacy_drops_rewards(tables: Tables) -> bool:
    """Return whether any raw referral has no reward ID, which made legacy reports drop all rewards."""
    reward_id = read_text(F.col("referral_reward_id").cast("string"))
    return not tables.raw(REFERRALS).filter(reward_id.isNull()).isEmpty()


def apply_policy(tables: Tables, policy: Policy) -> Tables:
    """Apply a policy to the input tables. Legacy mode clears deleted flags and usually zeroes rewards."""
    if not policy.legacy:
        return tables
    overrides = {MEMBERS: tables.raw(MEMBERS).withColumn("is_deleted", F.lit(False))}
    if legacy_drops_rewards(tables):
        # Keep the amount in a separate column so rows that differ only by amount are not deduplicated.
        rewards_df = tables.usable(REWARDS).withColumnRenamed(
            "reward_value", "lost_value"
        )
        overrides[REWARDS] = rewards_df.withColumn("reward_value", F.lit(0))
    return tables.replacing(overrides)


def judge_referrals(
    tables: Tables, policy: Policy = DEFAULT_POLICY, scope: ScratchScope | None = None
) -> DataFrame:
    """Return the report rows with all intermediate columns: lookups, local times, conditions and rules.

    Pass the ``scope`` in which the rows are written, if any, so that hot key detection and
    the joins share a single scan of the logs, payments and members.
    """
    tables = apply_policy(tables, policy)
    lookups = Lookups.of_all_versions(tables).with_one_scan_of(
        tables.usable(LOGS), scope
    )
    return validate_with_lookups(
        tables.cleaned(REFERRALS), lookups.held_in(scope) if scope else lookups, policy
    )


def with_compact_ids(tables: Tables) -> CleanedTables:
    """Return the cleaned tables with compact IDs, which reduce shuffle size without affecting validation."""
    encoded = {
        name: recode_columns(tables.cleaned(name), _ID_COLUMNS.get(name, ()), compact)
        for name in REQUIRED_COLUMNS
    }
    return CleanedTables(tables.spark, encoded)


def with_plain_ids(validated_df: DataFrame) -> DataFrame:
    """Decode the referral ID columns encoded by ``with_compact_ids`` back to their original strings."""
    return recode_columns(validated_df, _ID_COLUMNS[REFERRALS], expand)


def read_verdict_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read all tables except leads, whose category and fallback time zone never affect a verdict."""
    return read_tables(
        spark, data_dir, REFERRALS, LOGS, PAYMENTS, MEMBERS, REWARDS, STATUSES
    )


def build_report(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Check the inputs and build the report. Each referral has one row per combination of join matches."""
    require_inputs(tables)
    return judge_referrals(tables, policy).select(*REPORT_COLUMNS)


def build_current_report(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the report with one row per referral, using the latest version of each record."""
    tables = apply_policy(tables, policy)
    referrals_df = latest_per_key(tables.usable(REFERRALS), "referral_id", "updated_at")
    return validate_with_lookups(
        referrals_df, Lookups.of_latest_versions(tables), policy
    ).select(*REPORT_COLUMNS)


def control_totals(
    referrals_df: DataFrame,
    logs_df: DataFrame,
    verdicts_df: DataFrame,
    known_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row of counts for the cleaned referrals, cleaned logs and verdicts weighted by ``copies``.

    A table is not scanned if all of its counts are already in ``known_counts``.
    """

    def get_counts(df: DataFrame, **count_exprs: str) -> DataFrame:
        if known_counts and count_exprs.keys() <= known_counts.keys():
            return create_literal_df(
                df.sparkSession,
                [dict(known_counts)],
                to_ddl(dict.fromkeys(count_exprs, "bigint")),
            )
        return df.agg(*alias_columns(**count_exprs))

    count_dfs = [
        get_counts(
            referrals_df, input_rows="count(*)", referrals="count(DISTINCT referral_id)"
        ),
        verdicts_df.agg(
            *alias_columns(
                report_rows=sum_where("copies"),
                valid_rows=sum_where("copies", where=VERDICT),
                invalid_rows=sum_where("copies", where=f"NOT {VERDICT}"),
            )
        ),
        get_counts(
            logs_df,
            granted_log_rows="count_if(is_reward_granted)",
            ungranted_log_rows="count_if(NOT is_reward_granted)",
        ),
    ]
    combined_df = union_all(count_dfs)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def validate_referrals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, *, legacy: bool = False
) -> DataFrame:
    """Check every referral against the reward, payment and membership rules in local time."""
    policy = Policy(as_of=as_of, legacy=legacy)
    return build_report(read_tables(spark, data_dir), policy)


def legacy_referral_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reproduce the legacy report for comparison, including its loss of rewards and deleted flags."""
    return validate_referrals(spark, data_dir, as_of, legacy=True)


def current_referral_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the report with exactly one row per referral, using the latest version of each record."""
    return build_current_report(read_tables(spark, data_dir), Policy(as_of=as_of))


def export_report_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write the report as CSV, overwriting the previous one, and return the text that was written."""
    report_dir = resolve_output_folder(spark, output_dir, "report")
    write_report_csv(
        validate_referrals(spark, data_dir, as_of), report_dir, single_file=single_file
    )
    return read_report_text(spark, report_dir)


def validation_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the input referrals, report rows, valid and invalid rows, and reward grants."""
    tables = read_verdict_tables(spark, data_dir)
    return control_totals(
        tables.cleaned(REFERRALS), tables.cleaned(LOGS), count_outcomes(tables, as_of)
    )


def enrich_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referrals joined with their status, reward, payment, referrer, grant and lead."""
    tables = read_tables(spark, data_dir)
    lookups = Lookups.of_all_versions(tables)
    return enrich(tables.cleaned(REFERRALS), lookups, DEFAULT_POLICY.lead_key).select(
        "referral_id",
        "referral_at",
        "referral_source",
        "referrer_id",
        "referee_id",
        "referral_status",
        "reward_value",
        "transaction_id",
        "transaction_status",
        "transaction_at",
        "timezone_transaction",
        "transaction_type",
        "referrer_membership_expired",
        "referrer_is_deleted",
        "referrer_timezone",
        "source_transaction_id",
        "referee_reward_granted",
        "lead_matched",
        "lead_timezone",
        "referral_source_category",
    )


def referral_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral's time zone, the source of that zone, and its local timestamps and months."""
    return judge_referrals(read_tables(spark, data_dir)).select(
        "referral_id",
        "zone_origin",
        "effective_timezone",
        "local_referral_at",
        "local_transaction_at",
        "referral_month",
        "transaction_month",
    )


def referral_rule_flags(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Explain each verdict with one flag per business rule."""
    validated_df = judge_referrals(
        read_verdict_tables(spark, data_dir), Policy(as_of=as_of)
    )
    return validated_df.select("referral_id", *RULES, VERDICT)
