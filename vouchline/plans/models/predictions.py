"""Predict success probabilities for new referrals and win probabilities for new leads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join, mark_matches
from vouchline.plans.models.odds import (
    CLOCK_FEATURES,
    PRIOR_VARIANCE,
    probability,
    with_clock_features,
    with_log_odds,
)
from vouchline.plans.validation.lookups import get_first_lead_entries, get_latest_clubs
from vouchline.schema import LEADS, MEMBERS, REFERRALS, STATUSES, SUCCESS, WON
from vouchline.sources.exports import Tables, read_tables, read_usable
from vouchline.sources.scratch import materialize

# Referrals and leads created before this UTC date are used for training; the rest are scored.
SCORED_FROM = date(2025, 8, 1)


def mark_successes(tables: Tables) -> DataFrame:
    """Return the usable referral rows with a ``succeeded`` flag based on their status description."""
    statuses = tables.usable(STATUSES).filter(F.col("description") == SUCCESS)
    success_ids = statuses.selectExpr("id AS user_referral_status_id")
    return mark_matches(
        tables.usable(REFERRALS), success_ids, "user_referral_status_id", "succeeded"
    )


def predict_successes(tables: Tables, scored_from: date = SCORED_FROM) -> DataFrame:
    """Score referrals made on or after ``scored_from`` by source, local time and the referrer's club and history.

    Referrer cardinality is too high for one coefficient each. Instead, each referrer gets a log-odds
    offset from their training residuals, shrunk towards zero when they have few referrals.
    """
    labeled_df = (
        mark_successes(tables)
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                start="min((referral_at, referral_source, referrer_id))",
                succeeded="bool_or(succeeded)",
            )
        )
        .select("referral_id", "start.*", "succeeded")
    )
    with_club_df = join(
        labeled_df,
        get_latest_clubs(tables.usable(MEMBERS)),
        "referrer_id",
        scatter_by="referral_id",
    )
    features = ["referral_source", "homeclub", *CLOCK_FEATURES]
    referrals = materialize(
        with_clock_features(with_club_df, "referral_at", "timezone_homeclub")
        .withColumn("is_past", F.col("referral_at").cast("date") < scored_from)
        .select("referral_id", "referrer_id", "succeeded", "is_past", *features)
    )
    scored_df = with_log_odds(
        referrals, referrals.filter("is_past"), features, "succeeded"
    )
    referrer_offsets = (
        scored_df.filter("is_past AND referrer_id IS NOT NULL")
        .withColumn("expected", probability(F.col("log_odds")))
        .groupBy("referrer_id")
        .agg(
            *alias_columns(
                excess="sum(int(succeeded) - expected)",
                evidence="sum(expected * (1 - expected))",
            )
        )
        .select(
            "referrer_id",
            *alias_columns(record=f"excess / (evidence + {1 / PRIOR_VARIANCE})"),
        )
    )
    return join(
        scored_df.filter("NOT is_past"),
        referrer_offsets,
        "referrer_id",
        scatter_by="referral_id",
    ).select(
        "referral_id",
        "succeeded",
        probability(F.expr("log_odds + coalesce(record, 0)")).alias(
            "success_probability"
        ),
    )


def predict_wins(lead_log: DataFrame, scored_from: date = SCORED_FROM) -> DataFrame:
    """Score leads created on or after ``scored_from`` by their first entry's source category, club and local time."""
    first_entries = get_first_lead_entries(lead_log).filter("created_at IS NOT NULL")
    wins = lead_log.filter(F.col("current_status") == WON)
    features = ["source_category", "preferred_location", *CLOCK_FEATURES]
    leads = materialize(
        with_clock_features(
            mark_matches(first_entries, wins, "lead_id", "won"),
            "created_at",
            "timezone_location",
        )
        .withColumn("is_past", F.col("created_at").cast("date") < scored_from)
        .select("lead_id", "won", "is_past", *features)
    )
    scored_df = with_log_odds(
        leads.filter("NOT is_past"), leads.filter("is_past"), features, "won"
    )
    return scored_df.select(
        "lead_id", "won", probability(F.col("log_odds")).alias("win_probability")
    )


def predict_referral_success(
    spark: SparkSession, data_dir: str, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Train on historical referrals and predict the success probability of newer ones."""
    return predict_successes(
        read_tables(spark, data_dir, REFERRALS, STATUSES, MEMBERS), scored_from
    )


def score_leads(
    spark: SparkSession, data_dir: str, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Predict the win probability of newer leads from the features available at their first entry."""
    return predict_wins(read_usable(spark, data_dir, LEADS), scored_from)
