"""Ingest all delivered referral files into one typed table, tolerating schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.cleaning import convert_types, passes_null_rule
from vouchline.operators.frames import filter_without_pushdown, alias_columns
from vouchline.plans.uploads.deliveries import log_skipped_files
from vouchline.schema import RAW_COLUMNS, REFERRALS, get_null_rule
from vouchline.sources.scratch import resolve_output_folder
from vouchline.sources.storage import join_path
from vouchline.sources.stored import write_table
from vouchline.sources.uploads import (
    filter_files_with_unique_columns,
    explode_records,
    read_uploads,
)

INGESTED_REFERRALS = "ingested_referrals"
INGESTED_FILES = "ingested_files"

_COLUMNS = list(RAW_COLUMNS[REFERRALS])


def parse_uploaded_referrals(files: DataFrame) -> DataFrame:
    """Parse referral files into typed, usable records with their delivery, file path and record number.

    Fields are resolved by name. Column positions are looked up once per file, not per record.
    """
    column_positions = F.transform(
        F.lit(_COLUMNS), lambda name: F.array_position("column_names", name)
    )
    referral_files = filter_files_with_unique_columns(
        files.filter(F.col("table_name") == REFERRALS)
    )
    records = explode_records(
        referral_files.withColumn("places", column_positions)
    ).selectExpr(
        "delivery",
        "file_path",
        "record_no",
        *(
            f"get(fields, int(places[{index}]) - 1) AS {name}"
            for index, name in enumerate(_COLUMNS)
        ),
    )
    return filter_without_pushdown(
        convert_types(records, only=_COLUMNS),
        passes_null_rule(get_null_rule(REFERRALS, _COLUMNS)),
    )


def ingest_referrals(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the accepted referrals, overwriting previous output so that reruns are idempotent.

    A second table records each referral file's skip reason or dropped record count.
    """
    referrals = parse_uploaded_referrals(files).drop("delivery")
    accepted = write_table(referrals, join_path(output_dir, INGESTED_REFERRALS))
    accepted_counts = accepted.groupBy("file_path").agg(F.count("*").alias("kept"))
    outcomes = (
        files.filter(F.col("table_name") == REFERRALS)
        .withColumn(
            "failure",
            F.expr("coalesce(failure, if(names_collide, 'names collide', NULL))"),
        )
        .selectExpr(
            "file_path",
            "failure",
            "if(failure IS NULL, size(records), NULL) AS records",
        )
        .join(accepted_counts, "file_path", "left")
        .select(
            "file_path",
            "failure",
            "records",
            *alias_columns(dropped_records="records - coalesce(kept, 0)"),
        )
    )
    outcomes_path = join_path(output_dir, INGESTED_FILES)
    log_skipped_files(write_table(outcomes, outcomes_path), outcomes_path)
    return accepted


def ingest_uploaded_referrals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all delivered referral files into one typed table with row-level lineage."""
    return ingest_referrals(
        read_uploads(spark, data_dir),
        resolve_output_folder(spark, output_dir, "ingest"),
    )
