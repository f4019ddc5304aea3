"""Tests for model quality. Predictions are evaluated on held-out data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    make_referral_log,
    make_lead,
    make_user_log,
    make_transaction,
    make_source_tables,
    make_referral,
    create_tables,
    write_tables,
)
from vouchline import jobs
from vouchline.expected import expand_sql, load_expected_sql
from vouchline.plans.abuse.anomalies import SIGNALS
from vouchline.plans.models.predictions import predict_successes


def area_under_roc(rows: list[tuple]) -> float:
    scores_pdf = pd.DataFrame(rows, columns=["key", "outcome", "probability"])
    assert scores_pdf.probability.between(0, 1).all()
    positives = scores_pdf.outcome.sum()
    negatives = (~scores_pdf.outcome).sum()
    rank_sum = scores_pdf.probability.rank()[scores_pdf.outcome].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize(
    "name, outcomes, scale, least",
    [
        ("predict_referral_success", "scored_referral_outcomes", "sf0.01", 0.58),
        ("predict_referral_success", "scored_referral_outcomes", "sf0.1", 0.65),
        ("score_leads", "scored_lead_outcomes", "sf0.01", 0.62),
        ("score_leads", "scored_lead_outcomes", "sf0.1", 0.72),
    ],
)
def test_predictions_meet_minimum_holdout_auc(
    spark, data_root, name, outcomes, scale, least
):
    data_dir = str(data_root / scale)
    rows = getattr(jobs, name)(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], run_sql(data_dir, load_expected_sql(outcomes))[1]
    )
    assert area_under_roc(rows) >= least


def test_referral_predictions_have_no_label_leakage(spark):
    rows = make_edge_case_tables()
    predictions = []
    for outcome_overrides in (
        {},
        {
            "user_referral_status_id": 3,
            "transaction_id": None,
            "referral_reward_id": None,
        },
    ):
        holdout_referrals = [
            make_referral(
                referral_id,
                referral_at="2025-09-01",
                referrer_id=referrer_id,
                referral_source=source,
            )
            | outcome_overrides
            for referral_id, referrer_id, source in (
                ("a", "u0", "Lead"),
                ("b", "unseen", "Lead"),
                ("c", None, "unseen"),
            )
        ]
        tables = create_tables(
            spark,
            **rows | {"user_referrals": rows["user_referrals"] + holdout_referrals},
        )
        predictions.append(predict_successes(tables).drop("succeeded").collect())
    assert all(0 < probability < 1 for _, probability in predictions[0])
    assert_same_rows(*predictions)


def test_scores_leads_without_training_data(spark, tmp_path):
    holdout_lead = make_lead(
        created_at="2025-09-01", source_category=None, timezone_location="local"
    )
    scores_df = jobs.score_leads(spark, write_tables(tmp_path, lead_log=[holdout_lead]))
    assert_same_rows(scores_df, [("l1", False, 0.5)])


def test_segments_are_deterministic_with_low_within_cluster_variance(
    spark, sample_dir, settings
):
    segments_df = jobs.referrer_segments(spark, sample_dir)
    assert_matches_sql(
        segments_df.drop("segment"), sample_dir, load_expected_sql("referrer_traits")
    )
    segments_pdf = pd.DataFrame(segments_df.collect(), columns=segments_df.columns)
    features = segments_pdf[["success_share", "lead_share"]].assign(
        volume=np.log(segments_pdf.referrals)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == {1, 2, 3, 4, 5}
    assert (residuals**2).sum().sum() <= 0.45 * (features**2).sum().sum()
    settings({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(
        jobs.referrer_segments(spark, sample_dir), segments_pdf.itertuples(index=False)
    )


@pytest.mark.parametrize("referrers", [[None], ["u1", "u2"]])
def test_segmentation_handles_missing_or_identical_referrers(
    spark, tmp_path, referrers
):
    rows = make_source_tables(
        user_referrals=[
            make_referral(referrer_id=referrer_id) for referrer_id in referrers
        ]
    )
    segments_df = jobs.referrer_segments(spark, write_tables(tmp_path, **rows))
    assert_same_rows(
        segments_df,
        [(referrer_id, 1, 1.0, 0.0, 1) for referrer_id in referrers if referrer_id],
    )


@pytest.mark.parametrize("scale, most", [("sf0.01", 1.0), ("sf0.1", 0.5)])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale, most):
    data_dir = str(data_root / scale)
    query = """SELECT referral_source, referral_at::DATE, count(DISTINCT referral_id)
        FROM clean_referrals GROUP BY ALL"""
    daily_counts = {row[:2]: row[2] for row in run_sql(data_dir, expand_sql(query))[1]}
    training_days = pd.date_range("2024-07-01", "2025-11-02").date
    rows = jobs.forecast_daily_referrals(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 84
    forecast_sse = baseline_sse = 0.0
    for source, day, actual, forecast in rows:
        assert actual == daily_counts.get((source, day), 0) and forecast >= 0
        mean = np.mean(
            [
                daily_counts.get((source, training_day), 0)
                for training_day in training_days
            ]
        )
        forecast_sse += (actual - forecast) ** 2
        baseline_sse += (actual - mean) ** 2
    assert forecast_sse < most * baseline_sse


def test_forecast_ignores_rows_after_training_cutoff(spark, tmp_path):
    mondays = [date(2024, 7, 1) + timedelta(weeks=week) for week in range(70)]
    weekly_referrals = [
        make_referral(str(day), referral_at=str(day)) for day in mondays
    ]
    data_dir = write_tables(tmp_path, user_referrals=weekly_referrals)
    initial_forecasts = (
        jobs.forecast_daily_referrals(spark, data_dir)
        .drop("actual_referrals")
        .collect()
    )
    for source, day, forecast in initial_forecasts:
        assert forecast == pytest.approx(
            float(source == "User Sign Up" and day.weekday() == 0), abs=0.1
        )
    write_tables(
        tmp_path,
        user_referrals=[
            make_referral(str(n), referral_at="2025-11-03") for n in range(50)
        ],
    )
    assert_same_rows(
        jobs.forecast_daily_referrals(spark, data_dir).drop("actual_referrals"),
        initial_forecasts,
    )


def test_synthetic_abusers_rank_above_high_volume_legitimate_referrer(spark, tmp_path):
    rng = random.Random(9)
    rows = make_source_tables(
        user_referrals=[], user_referral_logs=[], paid_transactions=[], user_logs=[]
    )
    referrers = (
        ["busy"] * 400 + [f"honest{n}" for n in range(150)] * 4 + list(SIGNALS) * 12
    )
    for i, referrer_id in enumerate(referrers):
        # Each synthetic abuser's ID is the signal it triggers; other referrers occasionally trigger a random one.
        signal = (
            rng.choice(SIGNALS)
            if referrer_id not in SIGNALS and rng.random() < 0.05
            else referrer_id
        )
        referral_id, interval = f"r{i}", (
            timedelta(seconds=1) if signal == "in_burst" else timedelta(hours=2)
        )
        referral = make_referral(
            referral_id,
            referrer_id=referrer_id,
            referral_at=str(datetime(2024, 7, 1) + i * interval),
            referee_id=referrer_id if signal == "self_referral" else referral_id,
            referee_phone="shared" if signal == "shared_phone" else referral_id,
            transaction_id="shared" if signal == "shared_payment" else referral_id,
        )
        transaction_overrides = {
            "unknown_payment": [],
            "refunded_payment": [{}, {"transaction_status": "REFUNDED"}],
            "paid_before_referral": [{"transaction_at": "2024-01-01"}],
            "granted_without_payment": [{"transaction_status": "AWAITING"}],
        }.get(signal, [{}])
        grant_count = {"granted_twice": 2, "unknown_payment": 0}.get(signal, 1)
        rows["user_referrals"] += [referral, referral]
        rows["paid_transactions"] += [
            make_transaction(referral["transaction_id"], **overrides)
            for overrides in transaction_overrides
        ]
        rows["user_referral_logs"] += [
            make_referral_log(referral_id, id=log_id) for log_id in range(grant_count)
        ] * 2
        rows["user_logs"].append(make_user_log(referrer_id))
    scores_df = jobs.referrer_anomaly_scores(spark, write_tables(tmp_path, **rows))
    ranked_rows = sorted(scores_df.collect(), key=lambda row: row.anomaly_rank)
    assert [row.anomaly_rank for row in ranked_rows] == list(
        range(1, len(set(referrers)) + 1)
    )
    assert {
        (row.referrer_id, row.main_sign) for row in ranked_rows[: len(SIGNALS)]
    } == set(zip(SIGNALS, SIGNALS))
    assert (ranked_rows[-1].anomaly_score, ranked_rows[-1].main_sign) == (0, None)
