"""Audit the report's validation results and join fan-out."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions.logic import count_true
from vouchline.functions.numbers import sum_where
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join
from vouchline.operators.ranking import top_per_key
from vouchline.plans.validation.lookups import Lookups
from vouchline.plans.validation.outcomes import (
    count_outcomes,
    validate_with_merged_lookups,
    compute_outcomes,
    merge_equivalent_matches,
)
from vouchline.plans.validation.report import read_verdict_tables
from vouchline.plans.validation.rules import (
    AS_OF,
    REJECTING_RULES,
    SUCCESS_CONDITIONS,
    VERDICT,
)
from vouchline.schema import SUCCESS
from vouchline.sources.exports import Tables, read_tables

_MATCH_COUNTS = (
    "status_matches",
    "reward_matches",
    "transaction_matches",
    "referrer_matches",
    "log_sources",
)


def count_failed_conditions(outcomes: DataFrame) -> DataFrame:
    """Count how often each condition fails in rows marked successful, and how often it is the only failure."""
    successful = outcomes.filter(F.col("referral_status") == SUCCESS).withColumn(
        "failures", count_true(~F.col(name) for name in SUCCESS_CONDITIONS)
    )
    counts = (
        F.struct(
            *alias_columns(
                condition_name=F.lit(name),
                checked_rows=sum_where("copies"),
                failing_rows=sum_where("copies", where=f"NOT {name}"),
                sole_failure_rows=sum_where(
                    "copies", where=f"NOT {name} AND failures = 1"
                ),
            )
        )
        for name in SUCCESS_CONDITIONS
    )
    return successful.agg(F.array(*counts).alias("conditions")).select(
        F.inline("conditions")
    )


def count_invalid_reasons(outcomes: DataFrame) -> DataFrame:
    """Count invalid rows by local month, source category and violated rule."""
    violated_rules = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in REJECTING_RULES))
    )
    reasons_sql = f"CASE WHEN {VERDICT} THEN NULL WHEN size(broken) > 0 THEN broken ELSE array('no_rule') END"
    group_keys = ["referral_month", "referral_source_category", "reason"]
    return (
        outcomes.withColumn("broken", violated_rules)
        .withColumn("reason", F.explode(F.expr(reasons_sql)))
        .groupBy(*group_keys, "referral_id")
        .agg(*alias_columns(row_count="sum(copies)", reward="max(reward_value)"))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                invalid_rows="sum(row_count)",
                referrals="count(*)",
                reward_total="sum(reward)",
            )
        )
    )


def explain_fan_out(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return the maximum match count per lookup for each referral with multiple report rows.

    A referral row's fan-out is the product of its match counts, so dividing the report row count by
    that product gives the referral row count without a second scan.
    """
    fan_out_sql = " * ".join(
        f"greatest({count_column}, 1)" for count_column in _MATCH_COUNTS
    )
    return (
        _with_match_counts(tables, as_of)
        .groupBy("referral_id", *_MATCH_COUNTS)
        .agg(
            *alias_columns(
                copies="sum(copies)", valid=sum_where("copies", where=VERDICT)
            )
        )
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                report_rows="sum(copies)",
                referral_rows=f"sum(copies DIV ({fan_out_sql}))",
                **{
                    count_column: f"coalesce(max({count_column}), 0)"
                    for count_column in _MATCH_COUNTS
                },
                mixed_verdicts="sum(valid) BETWEEN 1 AND sum(copies) - 1",
            )
        )
        .filter("report_rows > 1")
    )


def _with_match_counts(tables: Tables, as_of: date) -> DataFrame:
    """Return outcome counts with each referral row's ``_MATCH_COUNTS``, which are null when unmatched."""
    merged = merge_equivalent_matches(Lookups.of_all_versions(tables), [as_of])
    # After merging, each referrer's window partition has at most four rows.
    total_snapshots = F.sum("snapshots").over(Window.partitionBy("referrer_id"))
    referrers = merged.referrers.withColumn("referrer_matches", total_snapshots)
    outcomes = validate_with_merged_lookups(
        tables, replace(merged, referrers=referrers), as_of
    )
    unmerged_lookups = {
        "status_matches": (merged.statuses, "user_referral_status_id"),
        "reward_matches": (merged.rewards, "referral_reward_id"),
        "transaction_matches": (merged.payments, "transaction_id"),
    }
    for count_column, (lookup, join_key) in unmerged_lookups.items():
        match_counts = lookup.groupBy(join_key).agg(F.count("*").alias(count_column))
        outcomes = join(outcomes, match_counts, join_key, scatter_by="referral_at")
    return outcomes


def draw_stratified_sample(report: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` referrals per status and verdict, selecting the lowest id hashes."""
    stratum_keys = ["referral_status", VERDICT]
    candidates = report.select(*stratum_keys, "referral_id").distinct()
    hashed = candidates.withColumn("digest", F.sha2("referral_id", 256))
    sampled = top_per_key(hashed, stratum_keys, ["digest"], size, "sample_no").alias(
        "drawn"
    )
    stratum_sizes = (
        candidates.groupBy(*stratum_keys)
        .agg(F.count("*").alias("stratum_size"))
        .alias("sizes")
    )
    join_condition = F.expr(
        " AND ".join(f"drawn.{name} <=> sizes.{name}" for name in stratum_keys)
    )
    return sampled.join(stratum_sizes, join_condition).select(
        *(f"drawn.{name}" for name in stratum_keys),
        "sample_no",
        "referral_id",
        "stratum_size",
    )


def success_condition_failures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report which conditions cause referrals marked successful to fail validation."""
    return count_failed_conditions(
        count_outcomes(read_verdict_tables(spark, data_dir), as_of)
    )


def invalid_reasons_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count invalid referrals and sum their rewards by local month, source category and rule."""
    return count_invalid_reasons(
        count_outcomes(read_tables(spark, data_dir), as_of, zones=True)
    )


def join_fanout_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Identify the sources of fan-out in the report and flag referrals with conflicting verdicts."""
    return explain_fan_out(read_verdict_tables(spark, data_dir), as_of)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 50, as_of: date = AS_OF
) -> DataFrame:
    """Draw a deterministic sample, stratified by status and verdict, for manual review of the report."""
    return draw_stratified_sample(
        compute_outcomes(read_verdict_tables(spark, data_dir), as_of), size
    )
