"""Load and clean delivered files, and store their records by delivery and table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.coercion import STRING_PARSERS, read_text, read_whole_number
from vouchline.operators.cleaning import convert_types
from vouchline.operators.frames import alias_columns
from vouchline.schema import (
    COLUMN_KINDS,
    COMPLETE_ROW_TABLES,
    CRITICAL_REFERRAL_COLUMNS,
    LEADING_KEY_COLUMNS,
    RAW_COLUMNS,
    REFERRALS,
    ColumnKind,
)
from vouchline.session import MAX_SHUFFLE_PARTITIONS, get_shuffle_partitions
from vouchline.sources.scratch import resolve_output_folder
from vouchline.sources.storage import join_path
from vouchline.sources.stored import write_table
from vouchline.sources.uploads import (
    filter_files_with_unique_columns,
    explode_records,
    read_uploads,
)

log = logging.getLogger(__name__)

FILE_LIST = "delivered_files"
LOADED_RECORDS = "loaded_records"
CLEANED_RECORDS = "cleaned_records"

_FILE_COLUMNS = ("file_path", "delivery", "table_name")
_BUCKETED_SCHEMA = "delivery string, table_name string, column_names array<string>, fields array<string>, shelf int"
_MAX_LOGGED_FAILURES = 20
_BUCKET_COUNTS = [1 << bits for bits in range(MAX_SHUFFLE_PARTITIONS.bit_length())]


def store_loaded(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the records of every readable file, plus each file's load outcome and failure reason.

    The file list is built from the first stored row of each file, so content is parsed only once.
    """
    is_loaded = F.expr("outcome = 'loaded'")
    files_with_counts = files.withColumns(
        {
            "row_count": F.when(is_loaded, F.size("records").cast("bigint")),
            "column_count": F.when(is_loaded, F.size("raw_names")),
            "records": F.when(is_loaded, F.col("records")),
        }
    )
    metadata_columns = [
        *_FILE_COLUMNS,
        "outcome",
        "row_count",
        "column_count",
        "failure",
    ]
    records = explode_records(files_with_counts, keep_empty_files=True)
    stored = _write_bucketed(
        records.select(*metadata_columns, "column_names", "record_no", "fields"),
        join_path(output_dir, LOADED_RECORDS),
    )
    first_rows = stored.filter("record_no IS NULL OR record_no = 1")
    file_list = write_table(
        first_rows.select(*metadata_columns), join_path(output_dir, FILE_LIST)
    )
    log_skipped_files(file_list, join_path(output_dir, FILE_LIST))
    return file_list


def log_skipped_files(file_list: DataFrame, path: str) -> None:
    """Log up to ``_MAX_LOGGED_FAILURES`` failed files; the table at ``path`` lists all of them."""
    skipped = file_list.filter("failure IS NOT NULL").select("file_path", "failure")
    for file_path, failure in skipped.take(_MAX_LOGGED_FAILURES):
        log.warning(
            "skipped %s: %s (all skipped files are listed in %s)",
            file_path,
            failure,
            path,
        )


def clean_records(files: DataFrame, *, signed_ids: bool = False) -> DataFrame:
    """Normalise and deduplicate each file's records, adding a ``copies`` count and a ``usable`` flag.

    Values remain strings, in canonical form, because the files have no common schema. A file with no
    records yields one row with null ``fields`` and zero ``copies``. With ``signed_ids``, the bigint
    columns of declared tables accept signed values, as they do when read from an export directory.
    """
    converter = _convert_text_with_signed_ids if signed_ids else _convert_text
    records = explode_records(
        filter_files_with_unique_columns(files), keep_empty_files=True
    )
    return (
        records.withColumn("fields", F.zip_with("column_names", "fields", converter))
        .groupBy(*_FILE_COLUMNS, "column_names", "fields")
        .agg(F.count("record_no").alias("copies"))
        .withColumn("usable", _passes_null_rule())
    )


def store_cleaned_records(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``clean_records`` and return per-file cleaning statistics."""
    stored = _write_bucketed(
        clean_records(files), join_path(output_dir, CLEANED_RECORDS)
    )
    return stored.groupBy("file_path", "table_name").agg(
        *alias_columns(
            rows_in="sum(copies)",
            duplicate_rows="sum(copies) - count(fields)",
            dropped_rows="count(fields) - count_if(usable)",
            rows_out="count_if(usable)",
            null_cells="sum(if(usable, size(fields) - size(array_compact(fields)), 0))",
        )
    )


def read_loaded_table(
    spark: SparkSession, output_dir: str, delivery: str, table: str
) -> DataFrame:
    """Read one delivered table written by ``store_loaded``, as strings with normalised column names.

    A duplicate column name is suffixed with its 1-based position, as in ``note (3)``.
    """
    records = spark.read.schema(f"outcome string, {_BUCKETED_SCHEMA}").parquet(
        join_path(output_dir, LOADED_RECORDS)
    )
    return _extract_table(records.filter("outcome = 'loaded'"), delivery, table)


def read_cleaned_table(
    spark: SparkSession, output_dir: str, delivery: str, table: str
) -> DataFrame:
    """Read the typed, deduplicated, usable rows of one table written by ``store_cleaned_records``."""
    records = spark.read.schema(f"usable boolean, {_BUCKETED_SCHEMA}").parquet(
        join_path(output_dir, CLEANED_RECORDS)
    )
    usable_records = records.withColumn(
        "fields", F.when(F.col("usable"), F.col("fields"))
    )
    return convert_types(_extract_table(usable_records, delivery, table))


def _write_bucketed(records: DataFrame, path: str) -> DataFrame:
    """Write each delivered table to one hash bucket (a shared ``shelf`` partition) to avoid small files."""
    num_buckets = max(
        count
        for count in _BUCKET_COUNTS
        if count <= get_shuffle_partitions(records.sparkSession)
    )
    bucketed = records.withColumn(
        "shelf", _bucket_id(F.col("delivery"), F.col("table_name"), num_buckets)
    )
    sorted_records = bucketed.hint("rebalance", "shelf").sortWithinPartitions(
        "shelf", "delivery", "table_name"
    )
    return write_table(sorted_records, path, partition_by="shelf")


def _bucket_id(delivery: Column, table: Column, num_buckets: int) -> Column:
    """Compute the bucket ID. IDs never overlap across ``_BUCKET_COUNTS``, so readers need not know the count."""
    return num_buckets + F.pmod(F.hash(delivery, table), F.lit(num_buckets))


def _extract_table(records: DataFrame, delivery: str, table: str) -> DataFrame:
    bucket_filter = F.col("shelf").isin(
        *(_bucket_id(F.lit(delivery), F.lit(table), count) for count in _BUCKET_COUNTS)
    )
    table_records = records.filter(
        bucket_filter & (F.col("delivery") == delivery) & (F.col("table_name") == table)
    )
    header = table_records.select("column_names").first()
    if header is None:
        raise KeyError(f"delivery {delivery} has no readable table {table}")
    columns = [
        F.get("fields", index).alias(
            f"{name} ({index + 1})" if name in header.column_names[:index] else name
        )
        for index, name in enumerate(header.column_names)
    ]
    return table_records.filter("fields IS NOT NULL").select(*columns)


def _convert_text(name: Column, text: Column) -> Column:
    converted = F.when(~name.isin(*COLUMN_KINDS), read_text(text))
    for kind in (
        ColumnKind.TIME,
        ColumnKind.FLAG,
        ColumnKind.WHOLE_NUMBER,
        ColumnKind.AMOUNT,
    ):
        names = [column for column in COLUMN_KINDS if COLUMN_KINDS[column] is kind]
        converted = converted.when(
            name.isin(*names), STRING_PARSERS[kind](text).cast("string")
        )
    return converted


def _convert_text_with_signed_ids(name: Column, text: Column) -> Column:
    bigint_columns = [
        f"{table}/{column}"
        for table, schema in RAW_COLUMNS.items()
        for column in schema
        if schema[column] == "bigint"
    ]
    signed_value = read_whole_number(text, signed=True).cast("string")
    return F.when(
        F.concat_ws("/", "table_name", name).isin(*bigint_columns), signed_value
    ).otherwise(_convert_text(name, text))


def _passes_null_rule() -> Column:
    """Build the ``schema.get_null_rule`` predicate for records whose table and header vary by row."""
    table = F.col("table_name")
    critical_null_flags = F.zip_with(
        "column_names",
        "fields",
        lambda name, value: name.isin(*CRITICAL_REFERRAL_COLUMNS) & value.isNull(),
    )
    return (
        F.when(table == REFERRALS, ~F.array_contains(critical_null_flags, True))
        .when(table.isin(*COMPLETE_ROW_TABLES), F.forall("fields", F.isnotnull))
        .otherwise(F.exists(F.slice("fields", 1, LEADING_KEY_COLUMNS), F.isnotnull))
    )


def load_csv_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every delivery's CSV files as tables, skip unreadable ones and list each outcome."""
    folder = resolve_output_folder(spark, output_dir, "deliveries")
    return store_loaded(read_uploads(spark, data_dir), folder).drop("failure")


def clean_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean every delivered table, with or without a declared schema, and count the rows removed per file."""
    folder = resolve_output_folder(spark, output_dir, "deliveries")
    return store_cleaned_records(read_uploads(spark, data_dir), folder)
