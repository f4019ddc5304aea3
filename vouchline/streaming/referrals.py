"""Streaming queries for referral validation and referral-to-payment matching."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions.clock import time_bucket_index, seconds_between
from vouchline.operators.cleaning import filter_valid_rows
from vouchline.operators.frames import union_all
from vouchline.operators.joins import skew_join, semi_join
from vouchline.plans.validation.enrichment import validate_with_lookups
from vouchline.plans.validation.lookups import Lookups, filter_to_referrals
from vouchline.plans.validation.rules import AS_OF, DEFAULT_POLICY, Policy
from vouchline.schema import (
    PAID,
    PAYMENTS,
    REFERRALS,
    REPORT_COLUMNS,
    cleaned_columns,
    to_ddl,
)
from vouchline.sources.exports import Tables, read_tables
from vouchline.sources.scratch import materialize, resolve_output_folder, scratch_scope
from vouchline.sources.storage import join_path
from vouchline.sources.stored import BatchTable
from vouchline.streaming.runner import deduplicate_stream, read_raw_stream, start

MATCH_WINDOW_SECONDS = 31 * 24 * 60 * 60


def get_validation_results_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the report table that ``start_validation`` appends to."""
    return BatchTable(
        spark, join_path(output_dir, "streamed_report"), to_ddl(REPORT_COLUMNS)
    )


def start_validation(
    raw_referrals: DataFrame,
    tables: Tables,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that validates each distinct referral row once against the other six ``tables``.

    New rows are written to storage before validation. The joins then run as a batch of known size and
    can use adaptive skew join handling, which is unavailable in a stateful stream.
    """
    if policy.legacy:
        raise ValueError(
            "one arrival can change every legacy verdict, so they cannot be streamed"
        )
    spark = raw_referrals.sparkSession
    staging_table = BatchTable(
        spark,
        join_path(output_dir, "streamed_referrals"),
        to_ddl(cleaned_columns(REFERRALS)),
    )
    report_table = get_validation_results_table(spark, output_dir)

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        referrals = staging_table.append(batch_df, batch_id)
        with scratch_scope():
            lookups = Lookups.of_all_versions(filter_to_referrals(referrals, tables))
            report_table.append(
                validate_with_lookups(referrals, lookups, policy), batch_id
            )

    writer = deduplicate_stream(
        filter_valid_rows(raw_referrals, REFERRALS)
    ).writeStream.foreachBatch(validate_batch)
    return start(writer, output_dir, "streamed_report", every)


def get_payment_matches_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table that ``start_payment_matching`` appends to."""
    schema = """
        referral_id string, transaction_id string, referral_at timestamp_ntz,
        transaction_at timestamp_ntz, lag_seconds double"""
    return BatchTable(spark, join_path(output_dir, "payment_matches"), schema)


def start_payment_matching(
    raw_referrals: DataFrame,
    raw_payments: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that emits each referral paid within 31 days, in the batch that completes the match.

    A stream-stream join would send all rows with a placeholder transaction id to one task. Instead,
    both streams are appended to one history table, where a payment is an event with a null referral id,
    and each micro-batch is joined with the history in the relevant time range.
    """
    referrals = filter_valid_rows(raw_referrals, REFERRALS).filter(
        "transaction_id IS NOT NULL"
    )
    paid_transactions = filter_valid_rows(raw_payments, PAYMENTS).filter(
        F.col("transaction_status") == PAID
    )
    events = union_all(
        [
            referrals.selectExpr(
                "transaction_id", "referral_id", "referral_at AS happened_at"
            ),
            paid_transactions.selectExpr(
                "transaction_id", "transaction_at AS happened_at"
            ),
        ]
    )
    writer = deduplicate_stream(events).writeStream.foreachBatch(
        partial(match_batch, output_dir=output_dir)
    )
    return start(writer, output_dir, "payment_matches", every)


def match_batch(events: DataFrame, batch_id: int, output_dir: str) -> None:
    """Append events to the history and write their matches, reading only the same and adjacent periods."""
    spark = events.sparkSession
    schema = "transaction_id string, referral_id string, happened_at timestamp_ntz, period bigint"
    history_table = BatchTable(
        spark, join_path(output_dir, "payment_match_history"), schema, split_by="period"
    )
    period = time_bucket_index(F.col("happened_at"), MATCH_WINDOW_SECONDS)
    new_events = history_table.append(events.withColumn("period", period), batch_id)
    # Safe to collect: the full range of parseable timestamps spans fewer than 120,000 periods.
    batch_periods = new_events.select("period").distinct().collect()
    prior_events = history_table.read(
        before=batch_id,
        parts={row.period + offset for row in batch_periods for offset in (-1, 0, 1)},
    )
    with scratch_scope():
        candidates = materialize(semi_join(prior_events, new_events, "transaction_id"))
        matches = _match_referrals_to_payments(
            new_events, candidates.unionByName(new_events)
        ).unionByName(_match_referrals_to_payments(candidates, new_events))
        get_payment_matches_table(spark, output_dir).append(matches, batch_id)


def _match_referrals_to_payments(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Match the referrals in ``left_events`` to the payments in ``right_events``.

    A referral is joined only to payments in the same or the next period, which avoids a full Cartesian
    product for a transaction id that is frequent on both sides.
    """
    referrals = left_events.filter("referral_id IS NOT NULL").selectExpr(
        "referral_id",
        "transaction_id",
        "happened_at AS referral_at",
        "explode(array(period, period + 1)) AS period",
    )
    payments = right_events.filter("referral_id IS NULL").selectExpr(
        "transaction_id", "happened_at AS transaction_at", "period"
    )
    lag_seconds = seconds_between(F.col("referral_at"), F.col("transaction_at"))
    return (
        skew_join(referrals, payments, ["transaction_id", "period"], "inner")
        .filter((lag_seconds > 0) & (lag_seconds <= MATCH_WINDOW_SECONDS))
        .withColumn("lag_seconds", lag_seconds.cast("double"))
    )


def stream_validate_referrals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate referrals as they arrive, against the stored payments, members, logs and lookups."""
    output_path = resolve_output_folder(spark, output_dir, "streamed-report")
    raw_referrals = read_raw_stream(spark, data_dir, REFERRALS)
    start_validation(
        raw_referrals, read_tables(spark, data_dir), output_path, Policy(as_of=as_of)
    ).awaitTermination()
    return get_validation_results_table(spark, output_path).read()


def stream_payment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the referral and payment streams and return the referrals paid within 31 days."""
    output_path = resolve_output_folder(spark, output_dir, "payment-matches")
    referrals, payments = (
        read_raw_stream(spark, data_dir, table_name)
        for table_name in (REFERRALS, PAYMENTS)
    )
    start_payment_matching(referrals, payments, output_path).awaitTermination()
    return get_payment_matches_table(spark, output_path).read()
