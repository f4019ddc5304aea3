"""Profile and validate each delivery independently within a single job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.formatting import time_text
from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join, mark_matches
from vouchline.operators.profiling import summarize_frequencies
from vouchline.plans.uploads.deliveries import clean_records
from vouchline.plans.validation.report import REQUIRED_COLUMNS, judge_referrals
from vouchline.plans.validation.rules import AS_OF, Policy
from vouchline.schema import (
    COLUMN_KINDS,
    LEADS,
    LOGS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REPORT_COLUMNS,
    REWARDS,
    STATUSES,
    TABLE_NAMES,
    ColumnKind,
    cleaned_columns,
)
from vouchline.sources.exports import CleanedTables
from vouchline.sources.scratch import materialize
from vouchline.sources.uploads import field_named, read_uploads

# Join keys used by validation, per table.
_JOIN_KEYS = {
    REFERRALS: (
        "referral_id",
        "referral_reward_id",
        "referrer_id",
        "transaction_id",
        "user_referral_status_id",
    ),
    LOGS: ("user_referral_id", "source_transaction_id"),
    PAYMENTS: ("transaction_id",),
    MEMBERS: ("user_id",),
    LEADS: ("lead_id",),
    REWARDS: ("id",),
    STATUSES: ("id",),
}


def profile_deliveries(files: DataFrame) -> DataFrame:
    """Profile each column of every file that can be cleaned, including its parsed type (``read_as``).

    The profile covers all distinct rows, including those dropped by cleaning, so the nulls that cause
    drops stay visible. ``rows_in`` counts the file's records and ``dropped_rows`` the unusable rows.
    """
    group_keys = ["delivery", "table_name", "column_name"]
    value, read_as = F.col("value"), F.col("read_as")
    records = materialize(clean_records(files))
    row_counts = records.groupBy(*group_keys[:2]).agg(
        *alias_columns(
            rows_in="sum(copies)", dropped_rows="count(fields) - count_if(usable)"
        )
    )
    cells = F.arrays_zip("column_names", F.coalesce("fields", F.array()))
    frequencies = (
        records.select(
            *group_keys[:2], "copies", F.inline(cells).alias("column_name", "value")
        )
        .groupBy(*group_keys, "value")
        .agg(*alias_columns(frequency="count_if(copies > 0)"))
        .withColumn("read_as", _kind_of(F.col("column_name")))
    )
    text = F.when(
        read_as == ColumnKind.TIME.value, time_text(value.try_cast("timestamp_ntz"))
    ).otherwise(value)
    number = F.coalesce(
        F.when(read_as == ColumnKind.FLAG.value, (value == "true").cast("double")),
        F.when(
            read_as.isin(ColumnKind.WHOLE_NUMBER.value, ColumnKind.AMOUNT.value),
            value.try_cast("double"),
        ),
    )
    profiles = summarize_frequencies(
        frequencies, [*group_keys, "read_as"], ["value"], text=text, number=number
    )
    return join(profiles.drop("top_number"), row_counts, group_keys[:2], "inner")


def validate_deliveries(files: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Build a validation report per ``delivery``, checking its referrals against its own tables only.

    As in a batch run, an unreadable file is treated as missing. A delivery that a batch run would reject
    has no validation results, only a single row with the rejection reason in ``refusal``.

    Join keys are prefixed with the delivery name, so all deliveries share one set of joins
    and a large delivery is still distributed across tasks by key.
    """
    cleaned_records = clean_records(
        files.filter(F.col("table_name").isin(*TABLE_NAMES)), signed_ids=True
    )
    records = materialize(cleaned_records.filter("usable"), partition_by=["table_name"])
    rejected_deliveries = materialize(_find_rejected_deliveries(files, records))
    combined_tables = {name: _combine_deliveries(records, name) for name in TABLE_NAMES}
    combined_tables[REFERRALS] = _combine_deliveries(
        join(records, rejected_deliveries, "delivery", "anti"), REFERRALS
    )
    report = judge_referrals(
        CleanedTables(files.sparkSession, combined_tables), Policy(as_of=as_of)
    ).select(
        F.substring_index("referral_id", "/", 1).alias("delivery"),
        *(
            _strip_delivery_prefix(name) if name in _JOIN_KEYS[REFERRALS] else name
            for name in REPORT_COLUMNS
        ),
    )
    return union_all([report, rejected_deliveries])


def _find_rejected_deliveries(files: DataFrame, usable_records: DataFrame) -> DataFrame:
    """Return each ``delivery`` that cannot be validated, with the first batch-run error as its ``refusal``."""
    table = F.col("table_name")
    is_loaded = F.expr("outcome = 'loaded'")
    required = F.coalesce(
        *(
            F.when(table == name, F.lit(list(columns)))
            for name, columns in REQUIRED_COLUMNS.items()
        )
    )
    missing = F.array_join(F.array_except(required, "column_names"), ", ")
    table_order = F.when(
        is_loaded & required.isNotNull(),
        F.array_position(F.lit(list(REQUIRED_COLUMNS)), table),
    )
    input_errors = (
        files.filter("delivery IS NOT NULL")
        .groupBy("delivery")
        .agg(
            F.coalesce(
                F.min_by(
                    F.concat(table, F.lit(": column names collide")),
                    F.when(F.col("names_collide"), table_order),
                ),
                F.when(
                    F.count_if(is_loaded & (table == REFERRALS)) == 0,
                    f"validation needs the table {REFERRALS}",
                ),
                F.min_by(
                    F.concat(table, F.lit(" lacks the columns "), missing),
                    F.when(missing != "", table_order),
                ),
            ).alias("fault")
        )
    )
    delivery_checks = mark_matches(
        input_errors,
        usable_records.filter(table == REFERRALS),
        "delivery",
        "has_referrals",
    )
    rejection_reason = F.coalesce(
        "fault", F.when(~F.col("has_referrals"), f"{REFERRALS} has no usable rows")
    )
    return delivery_checks.select("delivery", rejection_reason.alias("refusal")).filter(
        "refusal IS NOT NULL"
    )


def _combine_deliveries(records: DataFrame, table: str) -> DataFrame:
    """Return one table's typed rows from all deliveries, with join keys prefixed by the delivery name."""
    typed_records = records.filter(F.col("table_name") == table).select(
        "delivery",
        *(
            field_named(name).cast(dtype).alias(name)
            for name, dtype in cleaned_columns(table).items()
        ),
    )
    prefixed_keys = {
        key: F.expr(f"delivery || '/' || {key}") for key in _JOIN_KEYS[table]
    }
    return typed_records.withColumns(prefixed_keys).drop("delivery")


def _strip_delivery_prefix(key: str) -> Column:
    return F.expr(f"substring({key}, instr({key}, '/') + 1) AS {key}")


def _kind_of(column_name: Column) -> Column:
    kind_map = F.create_map(
        *(
            F.lit(text)
            for name, kind in COLUMN_KINDS.items()
            for text in (name, kind.value)
        )
    )
    return F.coalesce(kind_map[column_name], F.lit(ColumnKind.TEXT.value))


def profile_each_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every delivered table to identify data quality issues by club."""
    return profile_deliveries(read_uploads(spark, data_dir))


def validate_each_delivery(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Validate every delivery against its own tables, as if each folder were a separate batch run."""
    return validate_deliveries(read_uploads(spark, data_dir), as_of)
