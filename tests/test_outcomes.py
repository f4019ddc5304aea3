"""Test that pre-aggregated matches reproduce the full report's row counts without materializing its rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    make_referral_log,
    make_user_log,
    make_transaction,
    make_source_tables,
    make_referral,
    write_tables,
)
from vouchline import jobs
from vouchline.plans.validation.outcomes import count_outcomes
from vouchline.plans.validation.report import judge_referrals
from vouchline.plans.validation.rules import (
    AS_OF,
    RULES,
    SUCCESS_CONDITIONS,
    VERDICT,
    Policy,
)
from vouchline.sources.exports import read_tables

OUTCOME_COLUMNS = [
    "referral_id",
    "referral_month",
    "referral_source_category",
    *SUCCESS_CONDITIONS,
    *RULES,
    VERDICT,
]


def assert_outcome_counts_match(tables, as_of: date = AS_OF) -> None:
    assert_same_rows(
        count_outcomes(tables, as_of, zones=True)
        .groupBy(*OUTCOME_COLUMNS)
        .sum("copies"),
        judge_referrals(tables, Policy(as_of=as_of)).groupBy(*OUTCOME_COLUMNS).count(),
    )


@pytest.mark.parametrize("as_of", [AS_OF, date(2026, 3, 9)])
def test_outcome_counts_match_report_row_counts(spark, odd_dir, as_of):
    assert_outcome_counts_match(read_tables(spark, odd_dir), as_of)


def test_placeholder_transaction_id_counts_match_report(spark, tmp_path, settings):
    settings({"spark.vouchline.skew.pairedRows": 20})
    # The end of DST in Denver, a month boundary in Jakarta and the Unix epoch.
    boundaries = [
        datetime(2025, 11, 2, 8),
        datetime(2025, 5, 31, 17),
        datetime(1970, 1, 1),
    ]
    offsets = [-3600, -1800, -1, -0.000001, 0, 0.000001, 0.5, 1, 1800, 3600]
    timestamps = [
        str(boundary + timedelta(seconds=offset))
        for boundary in boundaries
        for offset in offsets
    ]
    timezones = ["America/Denver", "Asia/Jakarta", "Asia/Kolkata", "EST", "GMT+7"]
    tables = make_edge_case_tables()
    for row in [*tables["user_referrals"][::3], *tables["paid_transactions"][::3]]:
        row["transaction_id"] = "t1"
    tables["user_referrals"] += [make_referral(ts, referral_at=ts) for ts in timestamps]
    tables["paid_transactions"] += [
        make_transaction(transaction_at=ts, timezone_transaction=tz)
        for ts in timestamps
        for tz in timezones
    ]
    assert_outcome_counts_match(read_tables(spark, write_tables(tmp_path, **tables)))


def test_counts_sixteen_trillion_rows_without_join_explosion(spark, tmp_path):
    indices = range(2000)
    first_expiry = AS_OF - timedelta(days=500)
    first_payment = datetime(2025, 3, 11)
    tables = make_source_tables(
        user_referrals=[make_referral(referee_id=f"guest{n}") for n in indices],
        user_referral_logs=[
            make_referral_log(source_transaction_id=f"source{n}") for n in indices
        ],
        user_logs=[
            make_user_log(
                membership_expired_date=str(first_expiry + timedelta(days=day))
            )
            for day in indices
        ],
        paid_transactions=[
            make_transaction(transaction_at=str(first_payment + timedelta(minutes=n)))
            for n in indices
        ],
    )
    outcomes_df = count_outcomes(
        read_tables(spark, write_tables(tmp_path, **tables))
    ).select(VERDICT, "copies")
    assert_same_rows(
        outcomes_df, [(False, 500 * 2000 * 2000), (True, 1500 * 2000 * 2000)] * 2000
    )


def test_summaries_respect_as_of_date(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_source_tables())
    after_expiry = date(2026, 6, 2)
    assert jobs.referrer_scorecard(spark, data_dir).first().valid_successes == 1
    assert (
        jobs.referrer_scorecard(spark, data_dir, as_of=after_expiry)
        .first()
        .valid_successes
        == 0
    )
    assert_same_rows(
        jobs.as_of_sensitivity(spark, data_dir, dates=[after_expiry, date(2026, 6, 1)]),
        [(date(2026, 6, 1), 1, 1, 14), (after_expiry, 0, 0, 0)],
    )
