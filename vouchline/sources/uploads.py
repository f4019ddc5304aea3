"""Read the CSV files uploaded by clubs, which arrive as a table of ``file_path`` and ``content``.

Paths have the form ``<delivery>/<name>``. Headers vary between files, so records remain string arrays
until a job maps them to columns by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.csv_text import (
    count_fields,
    has_unclosed_quote,
    split_fields,
    split_records,
)
from vouchline.functions.text import standard_name_of
from vouchline.operators.frames import filter_without_pushdown, alias_columns
from vouchline.schema import UPLOADS
from vouchline.sources.exports import read_table

_TABLE_FILE = r"\A[^/]*/([^/]*)\.csv\z"
_OUTCOME_SQL = """
    CASE WHEN table_name IS NULL THEN 'ignored' WHEN failure IS NULL THEN 'loaded' ELSE 'failed' END"""


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads Parquet table from ``data_dir`` and parse it with ``parse_uploads``."""
    return parse_uploads(read_table(spark, data_dir, UPLOADS))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload into its header and records, returning one row per file.

    * ``delivery``, ``table_name``: only a ``.csv`` directly inside a delivery is treated as a table.
    * ``outcome``: ``ignored``, ``loaded``, or ``failed`` with the reason in ``failure``.
    * ``raw_names``, ``column_names``, ``names_collide``: the raw and normalized header names, and
      whether the normalized names contain duplicates.
    * ``records``: the text of each record after the header.
    """
    path, lines = F.col("file_path"), F.col("lines")
    is_table = path.rlike(_TABLE_FILE)
    files_with_lines = uploads.select(
        path,
        *alias_columns(
            delivery=F.when(path.contains("/"), F.substring_index(path, "/", 1)),
            table_name=F.when(is_table, F.regexp_extract(path, _TABLE_FILE, 1)),
        ),
        # Wrap in explode so that downstream filters do not each re-evaluate split_records.
        F.explode(F.array(F.when(is_table, split_records(F.col("content"))))).alias(
            "lines"
        ),
    )
    max_field_count = F.array_max(F.transform(lines, count_fields))
    failure_reason = (
        F.when(F.size(lines) == 0, "no header")
        .when(has_unclosed_quote(F.try_element_at(lines, F.lit(-1))), "unclosed quote")
        .when(
            max_field_count > F.size("raw_names"),
            "a record has more fields than the header",
        )
    )
    return (
        files_with_lines.withColumn("raw_names", split_fields(F.get(lines, 0)))
        .withColumns(
            {
                "column_names": F.transform("raw_names", standard_name_of),
                "records": F.expr("slice(lines, 2, greatest(size(lines), 0))"),
                "failure": failure_reason,
            }
        )
        .withColumns(
            {
                "names_collide": F.expr(
                    "size(array_distinct(column_names)) < size(column_names)"
                ),
                "outcome": F.expr(_OUTCOME_SQL),
            }
        )
        .drop("lines")
    )


def filter_loaded_files(files: DataFrame) -> DataFrame:
    """Return the files that were parsed successfully."""
    return filter_without_pushdown(files, F.expr("outcome = 'loaded'"))


def filter_files_with_unique_columns(files: DataFrame) -> DataFrame:
    """Return the files that were parsed successfully and have unique normalized column names."""
    return filter_without_pushdown(
        files, F.expr("outcome = 'loaded' AND NOT names_collide")
    )


def explode_records(files: DataFrame, *, keep_empty_files: bool = False) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no`` and ``fields`` null-padded to the header length.

    With ``keep_empty_files``, a file without records yields one row in which both are null.
    """
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    padding = F.expr(
        "array_repeat(CAST(NULL AS STRING), size(column_names) - size(fields))"
    )
    return (
        files.select("*", explode("records").alias("position", "record"))
        .withColumn("fields", split_fields(F.col("record")))
        .withColumns(
            {
                "record_no": F.expr("position + 1L"),
                "fields": F.concat("fields", padding),
            }
        )
        .drop("records", "record", "position")
    )


def field_named(name: str) -> Column:
    """A record's field under a standard column name; null if its file has no such column."""
    return F.get("fields", F.array_position("column_names", name).cast("int") - 1)
