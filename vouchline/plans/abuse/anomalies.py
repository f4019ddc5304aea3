"""Rank referrers by an anomaly score based on their abuse signals.

Any referral can trigger a signal by chance, so each referrer's signal rates are compared with the
programme-wide baseline. The score is the binomial log-likelihood ratio, which accounts for sample
size: ten flagged referrals out of twenty score higher than one out of two, and volume alone adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join, mark_matches
from vouchline.operators.sequences import add_sequence_columns
from vouchline.operators.skew import is_small
from vouchline.plans.abuse.claims import find_self_referrals, find_shared_values
from vouchline.plans.abuse.timing import find_bursts
from vouchline.plans.validation.lookups import get_grant_logs
from vouchline.schema import LOGS, MEMBERS, PAID, PAYMENTS, REFERRALS, REFUNDED
from vouchline.sources.exports import Tables, read_tables
from vouchline.sources.scratch import materialize

_ROW_SIGNALS = {
    "shared_phone": "phone_is_shared",
    "shared_payment": "payment_is_shared",
    "unknown_payment": "transaction_id IS NOT NULL AND refunded IS NULL",
    "refunded_payment": "refunded",
    "paid_before_referral": "paid_at < referral_at",
    "granted_without_payment": "grants > 0 AND paid_at IS NULL",
    "granted_twice": "grants > 1",
}
SIGNALS = (*_ROW_SIGNALS, "self_referral", "in_burst")


def count_signals(tables: Tables) -> DataFrame:
    """Count each referrer's referrals and how many of them trigger each of the ``SIGNALS``."""
    referrals = materialize(
        tables.usable(REFERRALS).select(
            "referrer_id",
            "referral_id",
            "referral_at",
            "referee_phone",
            "transaction_id",
        )
    )
    key_columns = ["referrer_id", "referral_id"]
    signal_flags = union_all(
        [
            _with_signal_inputs(referrals, tables).select(
                *key_columns, *alias_columns(**_ROW_SIGNALS)
            ),
            find_self_referrals(tables).selectExpr(
                *key_columns, "true AS self_referral"
            ),
            find_bursts(referrals).selectExpr(*key_columns, "true AS in_burst"),
        ]
    )
    return (
        signal_flags.groupBy(*key_columns)
        .agg(*alias_columns(**{signal: f"bool_or({signal})" for signal in SIGNALS}))
        .groupBy("referrer_id")
        .agg(
            *alias_columns(
                referrals="count(*)",
                **{signal: f"count_if({signal})" for signal in SIGNALS},
            )
        )
    )


def rank_by_anomaly_score(counts: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, its top contributing signal and a 1-based rank by descending score."""
    counts = materialize(counts)
    smoothed_rate = "(coalesce(sum({}), 0) + 1) / (coalesce(sum(referrals), 0) + 2)"
    base_rates = counts.agg(
        *alias_columns(**{signal: smoothed_rate.format(signal) for signal in SIGNALS})
    ).first()
    signal_scores_sql = ", ".join(
        f"struct({_log_likelihood_ratio_sql(signal, base_rates[signal])} AS surprise, '{signal}' AS sign)"
        for signal in SIGNALS
    )
    scored = counts.withColumn("signs", F.expr(f"array({signal_scores_sql})")).select(
        *counts.columns,
        *alias_columns(
            anomaly_score="aggregate(signs.surprise, 0D, (total, one) -> total + one)",
            main_sign="if(array_max(signs).surprise > 0, array_max(signs).sign, NULL)",
        ),
    )
    rank_input = scored.selectExpr(
        "*", "true AS everyone", "-anomaly_score AS descending"
    )
    ranked = add_sequence_columns(
        rank_input,
        "everyone",
        ["descending", "referrer_id"],
        crowded=not is_small(counts),
    )
    return ranked.selectExpr(
        "referrer_id",
        "run_no AS anomaly_rank",
        "anomaly_score",
        "main_sign",
        "referrals",
        *SIGNALS,
    )


def _with_signal_inputs(referrals: DataFrame, tables: Tables) -> DataFrame:
    is_paid = f"transaction_status = '{PAID}'"
    payments = (
        tables.usable(PAYMENTS)
        .groupBy("transaction_id")
        .agg(
            *alias_columns(
                paid_at=f"min(if({is_paid}, transaction_at, NULL))",
                refunded=f"bool_or(transaction_status = '{REFUNDED}')",
            )
        )
    )
    grants = (
        get_grant_logs(tables.cleaned(LOGS))
        .groupBy("referral_id")
        .agg(*alias_columns(grants="count(*)"))
    )
    enriched = join(referrals.filter("referrer_id IS NOT NULL"), grants, "referral_id")
    for key, flag in (
        ("referee_phone", "phone_is_shared"),
        ("transaction_id", "payment_is_shared"),
    ):
        enriched = mark_matches(
            enriched,
            find_shared_values(referrals, key),
            key,
            flag,
            scatter_by="referral_id",
        )
    return join(enriched, payments, "transaction_id", scatter_by="referral_id")


def _log_likelihood_ratio_sql(signal: str, base_rate: float) -> str:
    """Build SQL for the log-likelihood ratio of a referrer's signal rate, or 0 unless it exceeds ``base_rate``."""
    expected = f"(referrals * double({base_rate!r}))"
    unflagged = f"(referrals - {signal})"
    flagged_term = f"{signal} * ln({signal} / {expected})"
    unflagged_term = (
        f"coalesce({unflagged} * ln({unflagged} / (referrals - {expected})), 0)"
    )
    return f"if({signal} > {expected}, {flagged_term} + {unflagged_term}, 0)"


def referrer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank referrers by how unusual their referrals, payments and grants are."""
    return rank_by_anomaly_score(
        count_signals(read_tables(spark, data_dir, REFERRALS, LOGS, PAYMENTS, MEMBERS))
    )
