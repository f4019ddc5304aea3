"""End-to-end batch pipeline from CSV exports to cleaned tables, profiles and the report."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.cleaning import normalize_timestamps
from vouchline.operators.frames import create_literal_df
from vouchline.operators.skew import estimated_bytes
from vouchline.plans.cleaning.tables import CLEANED_FOLDER, store_cleaned
from vouchline.plans.profiling.profiles import try_profiles
from vouchline.plans.validation.report import (
    control_totals,
    judge_referrals,
    require_inputs,
    with_compact_ids,
    with_plain_ids,
)
from vouchline.plans.validation.rules import DEFAULT_POLICY, VERDICT, Policy
from vouchline.schema import LOGS, REFERRALS
from vouchline.session import run_concurrently, small_tasks, steady_splits
from vouchline.sources.csv_folder import NAMES_COLLIDE, CsvFolder, load_csv_folder
from vouchline.sources.exports import CleanedTables, Tables, read_table
from vouchline.sources.report_csv import write_csv, write_report_csv
from vouchline.sources.scratch import scratch_scope
from vouchline.sources.storage import join_path

SUMMARY_FOLDER = "summary"

_MANIFEST_SCHEMA = """
    table_name string, outcome string, column_count int, rows_in bigint, rows_out bigint,
    profiled_columns int, reason string"""


@dataclass(frozen=True)
class RunSummary:
    """Summary tables for a batch run. Each is also written as CSV under its field name."""

    manifest: DataFrame
    """The outcome and reason for every table in the input folder, including unexpected tables."""

    files: DataFrame
    cleaning: DataFrame
    profiles: DataFrame
    totals: DataFrame


def run_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    single_file: bool = False,
    time_formats: Sequence[str] = (),
) -> RunSummary:
    """Load, clean, profile and validate the CSV exports in ``input_dir``.

    Overwrites ``cleaned``, ``report`` and ``summary`` under ``output_dir``, so an interrupted run
    is safe to retry. Invalid input fails before any output is modified.
    The profiles and report are built from the stored cleaned tables.

    ``time_formats`` lists timestamp formats to accept in addition to ISO 8601, such as ``dd/MM/yyyy``.
    """
    with scratch_scope() as scope, steady_splits(spark):
        # Only legacy validation rereads the raw rows after cleaning.
        loaded = load_csv_folder(spark, input_dir, in_place=not policy.legacy)
        raw = Tables(
            spark,
            {
                name: normalize_timestamps(table, time_formats)
                for name, table in loaded.tables.items()
            },
        )
        require_inputs(raw)
        cleaning_audit = store_cleaned(raw, output_dir)
        cleaned_dir = join_path(output_dir, CLEANED_FOLDER)
        stored_tables = run_concurrently(
            spark, lambda name: read_table(spark, cleaned_dir, name), raw.names
        )
        cleaned = CleanedTables(spark, dict(zip(raw.names, stored_tables)))
        compact_tables = with_compact_ids(cleaned)

        def validate_and_write_report() -> dict[bool, int]:
            with scratch_scope() as join_scope:
                # Legacy validation depends on raw rows that cleaning drops.
                validated = judge_referrals(
                    raw if policy.legacy else compact_tables, policy, join_scope
                )
                report = validated if policy.legacy else with_plain_ids(validated)
                return write_report_csv(report, output_dir, single_file=single_file)

        verdict_counts, files = run_concurrently(
            spark,
            lambda step: step(),
            [validate_and_write_report, lambda: scope.keep(loaded.files)],
        )
        with small_tasks(spark, max(map(estimated_bytes, stored_tables))):
            profiles, failures = try_profiles(
                spark, cleaned.all_cleaned(), by_column=True
            )
        totals = _compute_control_totals(compact_tables, verdict_counts, profiles)

    def write_summary_table(name: str) -> None:
        write_csv(
            getattr(summary, name),
            join_path(output_dir, SUMMARY_FOLDER, name),
            mode="overwrite",
        )

    manifest = create_literal_df(
        spark,
        list(_build_manifest_rows(loaded, cleaning_audit, failures)),
        _MANIFEST_SCHEMA,
    )
    summary = RunSummary(manifest, files.rows, cleaning_audit, profiles, totals)
    run_concurrently(
        spark, write_summary_table, [field.name for field in fields(summary)]
    )
    return summary


def _compute_control_totals(
    cleaned: Tables, verdict_counts: Mapping[bool, int], profiles: DataFrame
) -> DataFrame:
    counts = [
        {VERDICT: verdict, "copies": count} for verdict, count in verdict_counts.items()
    ]
    verdicts = create_literal_df(
        cleaned.spark, counts, f"{VERDICT} boolean, copies bigint"
    )
    totals = control_totals(
        cleaned.cleaned(REFERRALS),
        cleaned.cleaned(LOGS),
        verdicts,
        _compute_profile_totals(profiles),
    )
    return create_literal_df(cleaned.spark, [totals.first().asDict()], totals.schema)


def _compute_profile_totals(profiles: DataFrame) -> dict[str, int]:
    """Derive control totals from the profiles, omitting tables that are empty or failed profiling."""
    by_column = {(row.table_name, row.column_name): row for row in profiles.collect()}
    id_stats = by_column.get((REFERRALS, "referral_id"))
    flag_stats = by_column.get((LOGS, "is_reward_granted"))
    totals = (
        {"input_rows": id_stats.row_count, "referrals": id_stats.distinct_count}
        if id_stats
        else {}
    )
    if flag_stats and flag_stats.top_value:
        # A cleaned flag is never null, so rows without the most frequent value have the opposite one.
        granted = (
            flag_stats.top_value_freq
            if flag_stats.top_value == "true"
            else flag_stats.row_count - flag_stats.top_value_freq
        )
        totals |= {
            "granted_log_rows": granted,
            "ungranted_log_rows": flag_stats.row_count - granted,
        }
    return totals


def _build_manifest_rows(
    loaded: CsvFolder, cleaning_audit: DataFrame, failures: Mapping[str, str]
) -> Iterator[dict[str, object]]:
    """Yield a row per table, marked ``unreadable``, ``bad_header``, ``empty``, ``profile_failed`` or ``profiled``."""
    for audit in cleaning_audit.filter(
        cleaning_audit.table_name.isin(*loaded.tables)
    ).collect():
        if not audit.rows_out:
            outcome = "empty"
            reason = "no row is left after cleaning"
        elif audit.table_name in failures:
            outcome = "profile_failed"
            reason = failures[audit.table_name]
        else:
            outcome, reason = "profiled", None
        profiled_count = audit.column_count if reason is None else 0
        yield {
            **audit.asDict(),
            "outcome": outcome,
            "profiled_columns": profiled_count,
            "reason": reason,
        }
    for name, table in loaded.skipped.items():
        yield {
            "table_name": name,
            "outcome": (
                "bad_header" if table.reason.startswith(NAMES_COLLIDE) else "unreadable"
            ),
            "column_count": table.column_count,
            "rows_in": table.row_count,
            "profiled_columns": 0,
            "reason": table.reason,
        }
