"""Test physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest

from vouchline import jobs
from vouchline.operators.profiling import profile_table
from vouchline.sources.exports import read_table


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_validation_does_not_force_broadcast_and_scans_referrals_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(jobs.validate_referrals(spark, sample_dir))
    assert "Broadcast" not in plan
    assert plan.count("user_referrals.parquet") == 1


def test_cleaning_parses_timestamps_once_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(jobs.clean_transactions(spark, sample_dir))
    assert plan.count("interval hour to minute") == 1
    assert count_plan_nodes(plan, "Exchange") == 1


def test_profile_uses_single_scan(spark, sample_dir, plan_of):
    plan = plan_of(profile_table(read_table(spark, sample_dir, "user_referrals")))
    assert count_plan_nodes(plan, "Scan parquet") == 1 and "Expand" not in plan


def test_profile_by_column_uses_single_scan_and_no_sort(spark, sample_dir, plan_of):
    plan = plan_of(
        profile_table(read_table(spark, sample_dir, "user_referrals"), by_column=True)
    )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Sort"),
    ) == (1, 2, 0)


def test_first_lead_rows_applies_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(jobs.first_lead_rows(spark, sample_dir))
    )


def test_duplicate_insensitive_jobs_prune_unused_columns(spark, sample_dir, plan_of):
    for job in (
        jobs.referral_bursts,
        jobs.club_referred_share,
        jobs.referrer_scorecard,
    ):
        assert "referee_name" not in plan_of(job(spark, sample_dir))
