"""Column-level profiles of the cleaned tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.formatting import NULL_PLACEHOLDER
from vouchline.functions.text import quoted
from vouchline.operators.frames import create_literal_df, alias_columns, union_tables
from vouchline.operators.profiling import most_frequent_values, preview, profile_table
from vouchline.operators.skew import is_small
from vouchline.session import run_concurrently
from vouchline.sources.exports import read_table, read_tables

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = """
    table_name string, column_name string, data_type string, row_count bigint,
    null_count bigint, null_pct double, distinct_count bigint, distinct_pct double,
    top_value string, top_value_freq bigint, min_value double, max_value double"""


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Eagerly profile the given cleaned tables and return one row per column.

    Each table runs as a separate Spark job, so a failed table is logged and skipped without affecting
    the others. Cleaned timestamps are all UTC, and their type is reported as ``timestamp``.
    """
    return try_profiles(spark, tables)[0]


def try_profiles(
    spark: SparkSession, tables: Mapping[str, DataFrame], *, by_column: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Return the ``profile_tables`` result and an error message for each table that failed."""
    failures = {}

    def collect_profile(name: str) -> list[dict[str, object]]:
        try:
            rows = profile_table(
                tables[name], name, ties_as_text=True, by_column=by_column
            ).collect()
        except (PySparkException, Py4JJavaError) as error:
            log.error("could not profile %s: %s", name, error)
            failures[name] = (
                str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
            )
            return []
        return [row.asDict() for row in rows]

    profile_rows = [
        row
        for table_rows in run_concurrently(spark, collect_profile, tables)
        for row in table_rows
    ]
    profiles = create_literal_df(spark, profile_rows, _PROFILE_SCHEMA)
    return (
        profiles.replace("timestamp_ntz", "timestamp", subset=["data_type"]),
        failures,
    )


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Format profiles as human-readable, locale-independent text."""

    def format_percent(name: str) -> Column:
        return F.concat(F.col(name).cast("decimal(7, 4)").cast("string"), F.lit("%"))

    frequency = F.format_number("top_value_freq", 0)
    top_value_text = F.concat("top_value", F.lit(" \N{RIGHTWARDS ARROW} "), frequency)
    return profiles.select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        *alias_columns(
            null_text=format_percent("null_pct"),
            distinct_text=format_percent("distinct_pct"),
            top_text=F.coalesce(top_value_text, F.lit(NULL_PLACEHOLDER)),
        ),
    )


def profile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every cleaned column: type, nulls, distinct values, top value and numeric range."""
    return profile_tables(spark, read_tables(spark, data_dir).all_cleaned())


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted profile summary of the cleaned tables, as displayed on each run."""
    return summarize_profiles(profile_all_tables(spark, data_dir))


def profile_any_table(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile a raw Parquet table without cleaning it."""
    df = read_table(spark, data_dir, table)
    if is_small(df):
        # A small file is read as one partition, so repartition to parallelise the aggregation.
        df = df.repartition(
            spark.sparkContext.defaultParallelism, *map(quoted, df.columns)
        )
    profile = profile_table(df).drop("table_name")
    is_number = F.expr("top_number IS NOT NULL AND data_type <> 'boolean'")
    return profile.withColumns(
        {
            "top_value": F.when(~is_number, F.col("top_value")),
            "top_number": F.when(is_number, F.col("top_number")),
        }
    )


def top_values(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """List each cleaned column's most frequent values to help spot unexpected labels and hot keys."""
    cleaned = read_tables(spark, data_dir).all_cleaned()
    return union_tables(
        {name: most_frequent_values(cleaned[name], limit) for name in cleaned}
    )


def table_preview(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Return the first rows of each cleaned table and the number of remaining rows."""
    cleaned = read_tables(spark, data_dir).all_cleaned()
    return union_tables({name: preview(cleaned[name], limit) for name in cleaned})
