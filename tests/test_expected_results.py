"""Tests that compare batch job results with their reference SQL queries in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import vouchline
from tests.compare import assert_matches_sql
from tests.rows import write_tables
from vouchline import jobs
from vouchline.expected import load_expected_sql
from vouchline.schema import TABLE_NAMES

SQL_QUERY_NAMES = {file.stem for file in Path(vouchline.__file__).parent.rglob("*.sql")}
BATCH_JOBS = sorted(
    name for name in jobs.__all__ if name in SQL_QUERY_NAMES and "stream" not in name
)
CASES = [
    *(("odd", name) for name in BATCH_JOBS),
    *(
        ("sample", name)
        for name in ("clean_all_tables", "profile_summary", "validate_referrals")
    ),
    ("empty", "as_of_sensitivity"),
    ("empty", "backfill_report_by_month"),
    ("empty", "clean_all_tables"),
    ("empty", "coercion_failures"),
    ("empty", "orphan_key_audit"),
    ("empty", "profile_all_tables"),
    ("empty", "success_condition_failures"),
    ("empty", "validation_summary"),
]
SKEW_SENSITIVE_JOBS = {
    "pairs": [
        "validate_referrals",
        "lead_key_comparison",
        "timezone_sensitive_referrals",
    ],
    "sequences": [
        *(
            "member_history",
            "repeat_referees",
            "lead_status_transitions",
            "conversion_cohorts",
        ),
        *("conflicting_keys", "referral_bursts"),
    ],
    "merged outcomes": [
        *(
            "as_of_sensitivity",
            "audit_sample",
            "grant_reconciliation",
            "invalid_reasons_by_month",
        ),
        *(
            "join_fanout_audit",
            "legacy_verdict_diff",
            "referral_funnel",
            "referrer_scorecard",
        ),
        *(
            "refunded_grants",
            "reward_ledger",
            "success_condition_failures",
            "top_referrers_by_club",
        ),
        "validation_summary",
    ],
}


def assert_as_expected(spark, name: str, data_dir: str) -> None:
    result_df = getattr(jobs, name)(spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_expected_sql(name))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        slow_operator in plan for slow_operator in ("Python", "Cartesian", "NestedLoop")
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir, tmp_path_factory) -> dict:
    """Return futures for the selected cases, run concurrently because each is too small to saturate Spark."""
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_NAMES, [])
    )
    data_dirs = {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (dataset, name): pool.submit(
                assert_as_expected, spark, name, data_dirs[dataset]
            )
            for dataset, name in selected_cases
        }


@pytest.mark.parametrize("tables, name", CASES)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("names", SKEW_SENSITIVE_JOBS.values(), ids=SKEW_SENSITIVE_JOBS)
def test_jobs_match_reference_sql_with_hot_key_splitting(
    spark, odd_dir, tiny_tasks, names
):
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(assert_as_expected, spark, name, odd_dir)
            for name in names
        }
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
