"""Streaming queries that maintain payment data quality metrics and each lead's current status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions.clock import resolve_timezone
from vouchline.operators.cleaning import convert_types, passes_null_rule
from vouchline.operators.frames import alias_columns
from vouchline.schema import LEADS, PAYMENTS, WON, get_null_rule
from vouchline.sources.scratch import resolve_output_folder
from vouchline.sources.storage import join_path
from vouchline.sources.stored import KeyedTable
from vouchline.streaming.runner import read_raw_stream, start, build_upsert_writer


def get_payment_quality_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_payment_quality``, with one row per day."""
    schema = "transaction_day date, row_count bigint, incomplete_rows bigint, unknown_zone_rows bigint"
    return KeyedTable(
        spark, join_path(output_dir, "payment_quality"), schema, ["transaction_day"]
    )


def start_payment_quality(
    raw_payments: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query counting total rows, null rule violations and unknown time zones per UTC day.

    Rows without a parseable timestamp are grouped under a null day. The result is small (one row
    per day), so every micro-batch rewrites the whole table.
    """
    typed_payments = convert_types(raw_payments)
    has_unknown_timezone = (
        F.isnotnull("timezone_transaction")
        & resolve_timezone("timezone_transaction").isNull()
    )
    daily_counts = typed_payments.groupBy(
        F.col("transaction_at").cast("date").alias("transaction_day")
    ).agg(
        *alias_columns(
            row_count="count(*)",
            incomplete_rows=F.count_if(
                ~passes_null_rule(get_null_rule(PAYMENTS, typed_payments.columns))
            ),
            unknown_zone_rows=F.count_if(has_unknown_timezone),
        )
    )
    table = get_payment_quality_table(raw_payments.sparkSession, output_dir)
    writer = daily_counts.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, _batch_id: table.replace_all(batch_df)
    )
    return start(writer, output_dir, "payment_quality", trigger_interval)


def get_lead_status_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_lead_status``, with one row per lead."""
    schema = """
        lead_id string, last_id bigint, current_status string, ever_won boolean,
        created_at timestamp_ntz"""
    return KeyedTable(spark, join_path(output_dir, "lead_status"), schema, ["lead_id"])


def start_lead_status(
    raw_leads: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query upserting each lead's status from its highest-ID entry. Duplicates do not affect the aggregates."""
    lead_history = convert_types(raw_leads).dropna(
        subset=["id", "lead_id", "current_status"]
    )
    lead_status = lead_history.groupBy("lead_id").agg(
        *alias_columns(
            last_id="max(id)",
            current_status="max((id, current_status)).current_status",
            ever_won=f"bool_or(current_status = '{WON}')",
            created_at="min(created_at)",
        )
    )
    table = get_lead_status_table(raw_leads.sparkSession, output_dir)
    return start(
        build_upsert_writer(table, lead_status),
        output_dir,
        "lead_status",
        trigger_interval,
    )


def stream_payment_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available raw payments and return daily counts of incomplete rows and unknown time zones."""
    folder = resolve_output_folder(spark, output_dir, "payment-quality")
    start_payment_quality(
        read_raw_stream(spark, data_dir, PAYMENTS), folder
    ).awaitTermination()
    return get_payment_quality_table(spark, folder).read()


def stream_lead_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available lead history entries and return each lead's current status."""
    folder = resolve_output_folder(spark, output_dir, "lead-status")
    start_lead_status(
        read_raw_stream(spark, data_dir, LEADS), folder
    ).awaitTermination()
    return get_lead_status_table(spark, folder).read()
