"""Test join keys that are skewed on both sides, with default thresholds and broadcast joins disabled."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_referral_log,
    make_user_log,
    make_transaction,
    make_source_tables,
    make_referral,
    write_tables,
)
from vouchline import jobs
from vouchline.expected import load_expected_sql
from vouchline.operators.joins import skew_join
from vouchline.plans.validation.outcomes import count_outcomes
from vouchline.sources.exports import read_tables

MID_MONTH = datetime(2025, 3, 11)
MATCHING_ROW_FACTORIES = {
    "paid_transactions": lambda n: make_transaction(
        transaction_at=str(MID_MONTH + timedelta(seconds=n))
    ),
    "user_logs": lambda n: make_user_log(
        membership_expired_date=str(date(2026, 1, 1) + timedelta(days=n))
    ),
    "user_referral_logs": lambda n: make_referral_log(
        source_transaction_id=f"source{n}"
    ),
}


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize("table", MATCHING_ROW_FACTORIES)
def test_hot_key_join_is_distributed_across_tasks(spark, tmp_path, table):
    indices = range(1500)
    tables = {
        "user_referrals": [make_referral(referee_id=f"guest{n}") for n in indices],
        table: [*map(MATCHING_ROW_FACTORIES[table], indices)],
    }
    report_df = jobs.validate_referrals(
        spark, write_tables(tmp_path, **make_source_tables(**tables))
    )
    counts_pdf = (
        report_df.groupBy(F.spark_partition_id().alias("task"), "referee_id")
        .agg(
            F.count_if("is_business_logic_valid").alias("valid"),
            F.count("referral_source_category").alias("rows"),
        )
        .toPandas()
    )
    assert (
        counts_pdf.groupby("referee_id")[["valid", "rows"]].sum().values.tolist()
        == [[1500, 1500]] * 1500
    )
    assert counts_pdf.groupby("task").rows.sum().max() < 0.3 * 1500**2


def test_skew_join_splits_many_hot_keys(spark, tiny_tasks):
    left_df, right_df = (
        spark.range(6000).selectExpr("id % 1200 AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_pdf = (
        skew_join(left_df, right_df, "key")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert_same_rows(
        joined_pdf[["key", "a", "b"]].values.tolist(), left_df.join(right_df, "key")
    )
    assert joined_pdf.groupby("key").task.nunique().median() >= 4


@pytest.mark.parametrize("name", ["timezone_sensitive_referrals", "verdict_history"])
def test_placeholder_id_results_match_reference_sql(spark, tmp_path, name):
    # DST ends in Denver, Lord Howe and Havana (on a month boundary), a DST start, and month boundaries.
    boundaries = [
        datetime(2025, 11, 2, 8),
        datetime(2025, 4, 5, 15),
        datetime(2020, 11, 1, 5),
        datetime(2025, 3, 9, 9),
    ]
    boundaries += [
        datetime(2025, 5, 31, 17),
        datetime(2025, 6, 1),
        datetime(2024, 10, 31, 21),
    ]
    offsets = [-3601, -3600, -1800, -0.000001, 0, 900, 3599, 3600]
    timestamps = [
        str(boundary + timedelta(seconds=offset))
        for boundary in boundaries
        for offset in offsets
    ]
    timezones = [
        "America/Denver",
        "Australia/Lord_Howe",
        "America/Havana",
        "Africa/Cairo",
        "Asia/Jakarta",
    ]
    timezones += ["EST", "?", "??"]
    tables = make_source_tables(
        user_referrals=[
            make_referral(ts, referral_at=ts, transaction_id=key)
            for ts in timestamps
            for key in ("t1", "t2")
        ],
        paid_transactions=[make_transaction("t2", timezone_transaction="?")]
        + [
            make_transaction(transaction_at=ts, timezone_transaction=tz)
            for ts in timestamps
            for tz in timezones
        ],
    )
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), data_dir, load_expected_sql(name)
    )


def test_evaluates_64_million_pairs_without_materializing_them(spark, tmp_path):
    referral_offsets = np.arange(8000) * 7
    payment_offsets = np.arange(8000) ** 2 // 100 + np.arange(8000)
    referrals = [
        make_referral(f"r{n}", referral_at=str(MID_MONTH + timedelta(seconds=int(n))))
        for n in referral_offsets
    ]
    payments = [
        MATCHING_ROW_FACTORIES["paid_transactions"](int(n)) for n in payment_offsets
    ]
    # One referral also has a second transaction ID, which shares a payment timestamp with the first.
    data_dir = write_tables(
        tmp_path,
        user_referrals=[*referrals, referrals[0] | {"transaction_id": "t2"}],
        paid_transactions=[*payments, payments[0] | {"transaction_id": "t2"}],
    )
    assert jobs.timezone_sensitive_referrals(spark, data_dir).collect() == []

    ((_, count, *quantiles),) = jobs.approx_payment_lag(spark, data_dir).collect()
    assert count == 8000**2
    for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
        lower_rank, upper_rank = (
            np.searchsorted(payment_offsets, referral_offsets + lag, side).sum()
            for side in ("left", "right")
        )
        assert lower_rank < math.ceil(
            (probability + 0.005) * count
        ) and upper_rank >= math.floor((probability - 0.005) * count)


def test_invalid_timezones_of_hot_referrer_do_not_fan_out_outcomes(spark, tmp_path):
    timezones = ["UTC", "Asia/Tokyo", *(f"junk{n}" for n in range(498))]
    tables = make_source_tables(
        user_referrals=[
            make_referral(f"r{n}", transaction_id="t1" if n else None)
            for n in range(1000)
        ],
        user_logs=[make_user_log(timezone_homeclub=tz) for tz in timezones],
    )
    outcomes_df = count_outcomes(
        read_tables(spark, write_tables(tmp_path, **tables)), zones=True
    )
    assert_same_rows(
        outcomes_df.select("copies"), [(500,)] * 999 + [(1,), (1,), (498,)]
    )
