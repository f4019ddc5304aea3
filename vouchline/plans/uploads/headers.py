"""Header normalisation, schema inference and required-column checks for delivered files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.coercion import read_text
from vouchline.functions.inference import infer_type
from vouchline.operators.frames import alias_columns, union_all
from vouchline.plans.uploads.referrals import parse_uploaded_referrals
from vouchline.schema import RAW_COLUMNS, REFERRALS, TABLE_NAMES
from vouchline.sources.uploads import explode_records, filter_loaded_files, read_uploads

_READINESS = """
    CASE
        WHEN referrals.outcome IS NULL THEN 'absent'
        WHEN referrals.outcome = 'failed' THEN 'unreadable'
        WHEN referrals.names_collide OR referrals.lacking <> '' THEN 'bad_header'
        WHEN has_usable_record THEN 'ready'
        ELSE 'empty'
    END"""


def list_headers(files: DataFrame) -> DataFrame:
    """Return one row per header field of each readable file, with its normalised name."""
    is_duplicate_name = (
        "size(column_names) - size(array_remove(column_names, column_name)) > 1"
    )
    return (
        filter_loaded_files(files)
        .select(
            "file_path",
            "column_names",
            F.posexplode("raw_names").alias("position", "raw_name"),
        )
        .withColumn("column_name", F.expr("column_names[position]"))
        .selectExpr(
            "file_path",
            "position + 1 AS field_no",
            "raw_name",
            "column_name",
            f"{is_duplicate_name} AS collides",
        )
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each table and column from its values in all readable files."""
    cells = (
        explode_records(filter_loaded_files(files), keep_empty_files=True)
        .select("*", F.posexplode("column_names").alias("position", "column_name"))
        .withColumn("value", read_text(F.expr("fields[position]")))
    )
    # Count each file once per column: use its first record, if any, and the first field with that name.
    is_first_in_file = "coalesce(record_no, 1) = 1 AND array_position(column_names, column_name) = position + 1"
    return cells.groupBy("table_name", "column_name").agg(
        *alias_columns(
            files=f"count_if({is_first_in_file})",
            value_count="count(value)",
            null_count="count(record_no) - count(value)",
            inferred_type=infer_type(F.col("value")),
        )
    )


def assess_deliveries(files: DataFrame) -> DataFrame:
    """Return each delivery's validation readiness, missing referral columns and missing lookup tables."""
    is_loaded = F.expr("outcome = 'loaded'")
    missing_columns = F.when(
        is_loaded, _missing_names(RAW_COLUMNS[REFERRALS], F.col("column_names"))
    )
    referral_file = F.struct(
        "outcome", "names_collide", missing_columns.alias("lacking")
    )
    table = F.col("table_name")
    file_metadata = files.filter("delivery IS NOT NULL").select(
        "delivery",
        *alias_columns(
            referrals=F.when(table == REFERRALS, referral_file),
            loaded_table=F.when(table.isin(*TABLE_NAMES) & is_loaded, table),
        ),
    )
    usable_deliveries = (
        parse_uploaded_referrals(files)
        .select("delivery")
        .distinct()
        .withColumn("usable", F.lit(True))
    )
    lookup_tables = set(TABLE_NAMES) - {REFERRALS}
    return (
        union_all([file_metadata, usable_deliveries])
        .groupBy("delivery")
        .agg(
            *alias_columns(
                referrals="max(referrals)",
                has_usable_record="count(usable) > 0",
                absent_tables=_missing_names(
                    lookup_tables, F.collect_set("loaded_table")
                ),
            )
        )
        .select(
            "delivery",
            *alias_columns(readiness=_READINESS, missing_columns="referrals.lacking"),
            "absent_tables",
        )
    )


def _missing_names(expected: Iterable[str], actual: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_except(F.lit(list(expected)), actual)), ","
    )


def normalize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of delivered files to normalised column names and flag collisions."""
    return list_headers(read_uploads(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema for every delivered table from all values in all of its files."""
    return infer_types(read_uploads(spark, data_dir))


def check_required_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery is ready for validation and list its missing columns and tables."""
    return assess_deliveries(read_uploads(spark, data_dir))
