"""Streaming queries over the reward check log: cleaning, grant state and retry sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions.clock import time_bucket_index, seconds_between
from vouchline.operators.cleaning import convert_types, filter_valid_rows
from vouchline.operators.frames import filter_without_pushdown, alias_columns
from vouchline.schema import LOGS, cleaned_columns, to_ddl
from vouchline.sources.scratch import resolve_output_folder
from vouchline.sources.storage import join_path
from vouchline.sources.stored import KeyedTable
from vouchline.streaming.runner import (
    deduplicate_stream,
    read_raw_stream,
    start,
    build_upsert_writer,
)

SESSION_GAP_SECONDS = 30 * 60

_REFERRAL_ID_COLUMN = "user_referral_id"
_SESSION_SCHEMA = """
    user_referral_id string, first_check_at timestamp_ntz, last_check_at timestamp_ntz,
    checks bigint, grants bigint"""


def read_cleaned_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table that ``start_log_cleaning`` appends to."""
    return spark.read.schema(to_ddl(cleaned_columns(LOGS))).parquet(
        join_path(output_dir, "cleaned_log")
    )


def start_log_cleaning(
    raw_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends cleaned rows, dropping duplicates no matter how late they arrive."""
    cleaned_log = deduplicate_stream(filter_valid_rows(raw_log, LOGS))
    writer = cleaned_log.writeStream.format("parquet").option(
        "path", join_path(output_dir, "cleaned_log")
    )
    return start(writer, output_dir, "cleaned_log", every)


def get_grant_state_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that ``start_grant_state`` upserts into, with one row per referral."""
    schema = """
        user_referral_id string, checks bigint, grants bigint, reward_granted boolean,
        first_granted_at timestamp_ntz, last_checked_at timestamp_ntz"""
    return KeyedTable(
        spark, join_path(output_dir, "grant_state"), schema, [_REFERRAL_ID_COLUMN]
    )


def start_grant_state(
    raw_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts checks and grants per referral. A later denial never revokes a grant."""
    checks = deduplicate_stream(
        filter_valid_rows(raw_log, LOGS).dropna(subset=[_REFERRAL_ID_COLUMN])
    )
    grant_state = checks.groupBy(_REFERRAL_ID_COLUMN).agg(
        *alias_columns(
            checks="count(*)",
            grants="count_if(is_reward_granted)",
            reward_granted="bool_or(is_reward_granted)",
            first_granted_at="min(if(is_reward_granted, created_at, NULL))",
            last_checked_at="max(created_at)",
        )
    )
    table = get_grant_state_table(raw_log.sparkSession, output_dir)
    return start(
        build_upsert_writer(table, grant_state), output_dir, "grant_state", every
    )


def get_session_slots_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of per-slot partial sessions that ``start_retry_sessions`` upserts into."""
    schema = f"{_SESSION_SCHEMA}, slot bigint"
    return KeyedTable(
        spark,
        join_path(output_dir, "retry_slots"),
        schema,
        [_REFERRAL_ID_COLUMN, "slot"],
    )


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per session, as of the last completed micro-batch."""
    return merge_slots_into_sessions(get_session_slots_table(spark, output_dir).read())


def start_retry_sessions(
    raw_log: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that sessionizes each referral's checks, splitting on gaps of over 30 minutes.

    Session windows would require a watermark and send an entire retry storm to one task. Instead, checks
    are aggregated into tumbling windows (slots) as long as the session gap, so a slot never spans two
    sessions. Each micro-batch upserts only the slots it changed, and ``read_sessions`` merges them on
    read. A late check can therefore merge two sessions without either being rewritten.
    """
    timestamped_checks = filter_without_pushdown(
        convert_types(raw_log),
        F.isnotnull(_REFERRAL_ID_COLUMN) & F.isnotnull("created_at"),
    )
    slot_aggregates = (
        deduplicate_stream(timestamped_checks)
        .groupBy(
            _REFERRAL_ID_COLUMN,
            time_bucket_index(F.col("created_at"), SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(
            *alias_columns(
                first_check_at="min(created_at)",
                last_check_at="max(created_at)",
                checks="count(*)",
                grants="count_if(is_reward_granted)",
            )
        )
    )
    writer = build_upsert_writer(
        get_session_slots_table(raw_log.sparkSession, output_dir), slot_aggregates
    )
    return start(writer, output_dir, "retry_sessions", every)


def merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    """Merge each referral's slots into sessions, splitting where inactivity exceeds the session gap."""
    referral_window = Window.partitionBy(_REFERRAL_ID_COLUMN).orderBy("slot")
    gap_seconds = seconds_between(
        F.lag("last_check_at").over(referral_window), F.col("first_check_at")
    )
    return (
        slots.withColumn("breaks", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("session", F.count_if("breaks").over(referral_window))
        .groupBy(_REFERRAL_ID_COLUMN, "session")
        .agg(
            *alias_columns(
                first_check_at="min(first_check_at)",
                last_check_at="max(last_check_at)",
                checks="sum(checks)",
                grants="sum(grants)",
            )
        )
        .drop("session")
    )


def stream_clean_referral_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the reward log as it arrives, appending deduplicated rows to a typed table."""
    output_path = resolve_output_folder(spark, output_dir, "cleaned-log")
    start_log_cleaning(
        read_raw_stream(spark, data_dir, LOGS), output_path
    ).awaitTermination()
    return read_cleaned_log(spark, output_path)


def stream_grant_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each referral's grant state from the stream of reward checks."""
    output_path = resolve_output_folder(spark, output_dir, "grant-state")
    start_grant_state(
        read_raw_stream(spark, data_dir, LOGS), output_path
    ).awaitTermination()
    return get_grant_state_table(spark, output_path).read()


def stream_retry_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group reward checks into sessions as they arrive, to detect retry storms."""
    output_path = resolve_output_folder(spark, output_dir, "retry-sessions")
    start_retry_sessions(
        read_raw_stream(spark, data_dir, LOGS), output_path
    ).awaitTermination()
    return read_sessions(spark, output_path)
