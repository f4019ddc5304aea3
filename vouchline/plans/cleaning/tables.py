"""Clean individual tables, or clean and write all tables with audit metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.compact import compact, expand, recode_columns
from vouchline.functions.logic import count_true
from vouchline.functions.text import quoted, title_case
from vouchline.operators.cleaning import clean_table, passes_null_rule
from vouchline.operators.frames import create_literal_df, alias_columns
from vouchline.schema import (
    LOGS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    TABLE_NAMES,
    get_null_rule,
)
from vouchline.session import COMPACT_CODEC, SMALL_TASK_BYTES, run_concurrently
from vouchline.sources.exports import Tables, read_table, read_tables, table_path
from vouchline.sources.scratch import resolve_output_folder
from vouchline.sources.storage import Storage, join_path

CLEANED_FOLDER = "cleaned"

# Standardized column names never contain spaces, so this name cannot collide.
_ROW_COUNT_COLUMN = "row copies"
_AUDIT_SCHEMA = """
    table_name string, column_count int, rows_in bigint, duplicate_rows bigint,
    dropped_rows bigint, rows_out bigint, null_cells bigint"""


def store_cleaned(tables: Tables, output_dir: str) -> DataFrame:
    """Clean and write every table to ``<output_dir>/cleaned``, returning per-table audit metrics.

    Existing output is overwritten; declared tables missing from the input are written as empty
    tables. The folder can then be used as the ``data_dir`` of other jobs.
    """
    names = dict.fromkeys([*TABLE_NAMES, *tables.names])
    folder = join_path(output_dir, CLEANED_FOLDER)

    def write_table(name: str) -> dict[str, object]:
        return _write_and_audit(tables.typed(name), name, table_path(folder, name))

    return create_literal_df(
        tables.spark, run_concurrently(tables.spark, write_table, names), _AUDIT_SCHEMA
    )


def _write_and_audit(typed: DataFrame, name: str, path: str) -> dict[str, object]:
    """Clean a table, collect its audit metrics and write it in a single pass.

    Metrics are observed after the shuffle, in the write stage. Spark counts each task in that stage
    once, so the metrics stay exact even if executor loss forces earlier stages to be recomputed.
    """
    columns = [quoted(column) for column in typed.columns]
    is_usable = passes_null_rule(get_null_rule(name, typed.columns))
    null_count = count_true(F.isnull(column) for column in columns)
    aggregates = alias_columns(
        rows_in=F.sum(_ROW_COUNT_COLUMN),
        duplicate_rows=F.sum(F.col(_ROW_COUNT_COLUMN) - 1),
        dropped_rows=F.count_if(~is_usable),
        rows_out=F.count_if(is_usable),
        null_cells=F.sum(F.when(is_usable, null_count)),
    )
    observation = Observation()
    string_columns = [
        column for column, data_type in typed.dtypes if data_type == "string"
    ]
    deduplicated = (
        recode_columns(typed, string_columns, compact)
        .groupBy(*columns)
        .agg(F.count("*").alias(_ROW_COUNT_COLUMN))
    )
    cleaned = (
        deduplicated.observe(observation, *aggregates)
        .filter(is_usable)
        .drop(_ROW_COUNT_COLUMN)
    )
    # Limit the row group size, since a row group is the smallest split a downstream task can read.
    writer = recode_columns(cleaned, string_columns, expand).write.option(
        "parquet.block.size", SMALL_TASK_BYTES
    )
    writer.parquet(path, mode="overwrite", compression=COMPACT_CODEC)
    metrics = {metric: value or 0 for metric, value in observation.get.items()}
    return {"table_name": name, "column_count": len(columns), **metrics}


def resolve_cleaned_folder(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Where the cleaned tables go. Raises ``ValueError`` if they would replace their own input."""
    folder = join_path(output_dir, CLEANED_FOLDER)
    if Storage(spark).is_same(str(data_dir), folder):
        raise ValueError(
            f"the cleaned tables would replace their own input, {data_dir}"
        )
    return folder


def clean_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the seven exports, write them for downstream jobs and return per-table audit metrics."""
    folder = resolve_output_folder(spark, output_dir, "cleaning")
    resolve_cleaned_folder(spark, data_dir, folder)
    return store_cleaned(read_tables(spark, data_dir), folder)


def clean_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated referrals, dropping rows that are missing a required value."""
    return clean_table(read_table(spark, data_dir, REFERRALS), REFERRALS)


def clean_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated reward check logs that have at least one non-null key."""
    return clean_table(read_table(spark, data_dir, LOGS), LOGS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated payments, dropping incomplete rows."""
    return clean_table(read_table(spark, data_dir, PAYMENTS), PAYMENTS)


def clean_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed member snapshots, each with a valid expiry date and deleted flag."""
    return clean_table(read_table(spark, data_dir, MEMBERS), MEMBERS)


def title_case_referees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned referral's referee name and phone in title case."""
    return clean_referrals(spark, data_dir).select(
        "referral_id",
        *(
            title_case(F.col(name)).alias(name)
            for name in ("referee_name", "referee_phone")
        ),
    )
