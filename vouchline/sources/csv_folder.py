"""Load a folder of CSV exports as named tables, skipping unreadable files.

Each top-level ``<table>.csv`` is a table, either a single file or a folder of part files. Files of any size
use the same parser as uploaded files, ``functions/csv_text.py``. Spark's built-in CSV reader is not used
because it maps fields by position, silently accepts truncated files and has different quoting rules.

One pass finds each file's header, size and errors; a second is needed only if fields contain line breaks.
Records are parsed once and materialized, unless the caller reads them only once. Per-file metadata
stays in a DataFrame, and only the distinct headers are collected to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.coercion import read_text, read_whole_number
from vouchline.functions.csv_text import count_fields, has_unclosed_quote, split_fields
from vouchline.functions.inference import infer_type
from vouchline.functions.text import quoted, standard_name_of, string_array_literal
from vouchline.operators.frames import (
    create_empty_df,
    create_literal_df,
    alias_columns,
    union_all,
)
from vouchline.operators.joins import join
from vouchline.schema import COLUMN_KINDS, RAW_COLUMNS
from vouchline.session import run_concurrently, steady_splits, configure_session
from vouchline.sources.csv_lines import Lines, read_lines, read_records, record_stats
from vouchline.sources.scratch import materialize, materialize_result
from vouchline.sources.storage import Entry, Storage

log = logging.getLogger(__name__)

NO_HEADER = "no header"
NAMES_COLLIDE = "column names collide"
_FILE_LIST_SCHEMA = "table_name string, file_path string, row_count bigint, column_count int, failure string"
# Number of rows sampled for type inference before a full scan. It never affects the inferred types.
_LEADING_ROWS = 1000


@dataclass(frozen=True)
class SkippedTable:
    """The reason all of a table's files were skipped. Counts are available if only its header is invalid."""

    reason: str
    column_count: int | None = None
    row_count: int | None = None


@dataclass(frozen=True)
class CsvFolder:
    """Loaded tables, skipped tables and a ``files`` DataFrame with one row per file."""

    tables: dict[str, DataFrame]
    skipped: dict[str, SkippedTable]
    files: DataFrame


def load_csv_folder(
    spark: SparkSession, folder: str, *, in_place: bool = False
) -> CsvFolder:
    """Load each top-level CSV in a folder as a table named after its stem, with normalized column names.

    Declared tables use their raw export types; types are inferred for the others. In a folder of part
    files, empty files and names starting with ``_`` or ``.`` are ignored as markers. Raises if the
    path is not a folder, or if a declared table has duplicate column names.

    With ``in_place``, records are not materialized and each use of a table parses its files again.
    The load and all uses must then run within the same ``steady_splits`` context.
    """
    storage = Storage(configure_session(spark))
    if not storage.exists(folder):
        raise FileNotFoundError(f"the input folder {folder} does not exist")
    if not storage.is_folder(folder):
        raise NotADirectoryError(f"the input {folder} is not a folder")
    entries = {
        entry.name.removesuffix(".csv"): entry
        for entry in storage.matches(folder, "*.csv")
    }

    def load_or_skip(table_name: str) -> tuple[DataFrame | SkippedTable, DataFrame]:
        try:
            return _load_table(spark, table_name, entries[table_name], in_place)
        except (PySparkException, Py4JJavaError):
            if entries[table_name].is_folder or storage.can_open(
                entries[table_name].path
            ):
                raise
            return _skip_table(
                spark, table_name, entries[table_name], "cannot be opened"
            )

    with steady_splits(spark):
        results = dict(zip(entries, run_concurrently(spark, load_or_skip, entries)))
    return CsvFolder(
        tables={
            name: table
            for name, (table, _) in results.items()
            if isinstance(table, DataFrame)
        },
        skipped={
            name: table
            for name, (table, _) in results.items()
            if isinstance(table, SkippedTable)
        },
        files=union_all(
            [
                create_empty_df(spark, _FILE_LIST_SCHEMA),
                *(files_df for _, files_df in results.values()),
            ]
        ),
    )


def _load_table(
    spark: SparkSession, table_name: str, entry: Entry, in_place: bool
) -> tuple[DataFrame | SkippedTable, DataFrame]:
    is_hidden_from_spark = entry.name.startswith(("_", ".")) and not entry.is_folder
    path, options = (
        Storage(spark).plain_alias(entry.path)
        if is_hidden_from_spark
        else (entry.path, {})
    )
    lines = read_lines(spark, path, **options)

    def read_and_parse() -> DataFrame:
        return _parse_records(read_records(spark, path, lines=lines, **options))

    records_df = (
        read_and_parse()
        if in_place
        else materialize_result(lambda: read_and_parse().drop("record"))
    )
    files_df = materialize(_inspect_files(_compute_split_stats(lines, records_df)))
    agg_exprs = alias_columns(
        first_file="min(file)", files="count(*)", row_count="sum(row_count)"
    )
    layouts = sorted(
        files_df.groupBy("names", "failure").agg(*agg_exprs).collect(),
        key=lambda row: row.first_file,
    )
    if not layouts:
        return _skip_table(spark, table_name, entry, NO_HEADER)

    skipped = None
    for layout in (layout for layout in layouts if layout.failure):
        has_duplicate_columns = layout.failure.startswith(NAMES_COLLIDE)
        if has_duplicate_columns and table_name in RAW_COLUMNS:
            raise ValueError(f"{table_name}: {layout.failure}")
        example_path = layout.first_file if entry.is_folder else entry.path
        log.warning(
            "skipped %s: %s (%d such files in %s)",
            example_path,
            layout.failure,
            layout.files,
            table_name,
        )
        counts = (len(layout.names), layout.row_count) if has_duplicate_columns else ()
        skipped = skipped or SkippedTable(layout.failure, *counts)

    columns = list(
        dict.fromkeys(
            column
            for layout in layouts
            if not layout.failure
            for column in layout.names
        )
    )
    file_list_df = files_df.select(
        *alias_columns(
            table_name=F.lit(table_name),
            file_path=(
                "url_decode(replace(file, '+', '%2B'))"
                if entry.is_folder
                else F.lit(entry.path)
            ),
            row_count="if(failure IS NULL, row_count, NULL)",
            column_count="if(failure IS NULL, size(names), NULL)",
        ),
        "failure",
    )
    row_count = sum(layout.row_count for layout in layouts if not layout.failure)
    return (
        _with_raw_types(
            _map_fields_to_columns(records_df, files_df, columns), table_name, row_count
        )
        if columns
        else skipped
    ), file_list_df


def _skip_table(
    spark: SparkSession, table_name: str, entry: Entry, reason: str
) -> tuple[SkippedTable, DataFrame]:
    log.warning("skipped %s: %s", entry.path, reason)
    file_row = {"table_name": table_name, "file_path": entry.path, "failure": reason}
    return SkippedTable(reason), create_literal_df(spark, [file_row], _FILE_LIST_SCHEMA)


def _parse_records(records_df: DataFrame) -> DataFrame:
    record = F.col("record")
    parsed_columns = {
        "fields": split_fields(record),
        "is_cut_off": record.contains('"') & has_unclosed_quote(record),
    }
    return records_df.withColumns(parsed_columns).withColumn(
        "width", count_fields(record)
    )


def _compute_split_stats(lines: Lines, records_df: DataFrame) -> DataFrame:
    """Return ``record_stats`` per split, with ``is_cut_off`` set if a record starting in it is truncated."""
    if lines.are_records:
        return lines.splits.withColumn("is_cut_off", F.lit(False))
    # Unless the fields are materialized, only the first record of each split is parsed.
    fields = (
        split_fields(F.col("record"))
        if "record" in records_df.columns
        else F.col("fields")
    )
    return records_df.groupBy("file", "split").agg(
        *record_stats(fields), *alias_columns(is_cut_off="bool_or(is_cut_off)")
    )


def _inspect_files(split_stats_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` position, column ``names``, ``row_count`` and any ``failure``."""
    file_stats_df = split_stats_df.groupBy("file").agg(
        *alias_columns(
            is_utf8="bool_and(all_utf8)",
            is_cut_off="bool_or(is_cut_off)",
            width="max(widest)",
            row_count="sum(records) - 1",
            header="min(if(records > 0, (split, first_record AS place), NULL))",
            fields="min_by(first_fields, if(records > 0, split, NULL))",
        )
    )

    def normalize_column_name(header: Column, index: Column) -> Column:
        return F.coalesce(
            F.nullif(standard_name_of(header), F.lit("")),
            F.format_string("unnamed_%d", index),
        )

    duplicate_names = F.filter(
        "names", lambda name, index: F.array_position("names", name) <= index
    )
    duplicate_names_text = F.array_join(
        F.sort_array(F.array_distinct(duplicate_names)), ", "
    )
    failure = (
        F.when(~F.col("is_utf8"), "not UTF-8")
        .when(F.isnull("names"), NO_HEADER)
        .when(F.col("is_cut_off"), "unclosed quote")
        .when(
            F.col("width") > F.size("names"), "a record has more fields than the header"
        )
        .when(
            F.size(duplicate_names) > 0,
            F.concat(F.lit(f"{NAMES_COLLIDE}: "), duplicate_names_text),
        )
    )
    normalized_df = file_stats_df.withColumn(
        "names", F.transform("fields", normalize_column_name)
    )
    return normalized_df.select(
        "file", "header", "names", "row_count", failure.alias("failure")
    )


def _map_fields_to_columns(
    records_df: DataFrame, files_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the records of readable files as string columns, mapping fields by each file's own header."""
    indices = F.transform(
        string_array_literal(columns),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    readable_df = files_df.filter("failure IS NULL").select(
        "file", "header", indices.alias("places")
    )
    rows_df = join(
        records_df.filter("width IS NOT NULL"), readable_df, "file", "inner"
    ).filter("(split, place) <> header")
    return rows_df.select(
        *(
            F.get("fields", F.col("places")[i]).alias(name)
            for i, name in enumerate(columns)
        )
    )


def _with_raw_types(df: DataFrame, table_name: str, row_count: int) -> DataFrame:
    def read_column(column: str) -> Column:
        return read_text(F.col(quoted(column)))

    def infer_column_types(
        input_df: DataFrame, columns: list[str]
    ) -> dict[str, str | None]:
        if not (columns and row_count):
            return dict.fromkeys(columns)
        return dict(
            zip(
                columns,
                input_df.agg(
                    *(infer_type(read_column(column)) for column in columns)
                ).first(),
            )
        )

    if table_name in RAW_COLUMNS:
        int_columns = [
            column
            for column in df.columns
            if RAW_COLUMNS[table_name].get(column) == "bigint"
        ]
        return df.withColumns(
            {
                column: read_whole_number(read_column(column), signed=True)
                for column in int_columns
            }
        )
    # Leave known columns as strings, since cleaning needs the raw text to convert them.
    unknown_columns = [column for column in df.columns if column not in COLUMN_KINDS]
    # One value that fits no other type makes its column a string. Other types must be verified on all rows.
    types = (
        infer_column_types(df.coalesce(1).limit(_LEADING_ROWS), unknown_columns)
        if row_count > _LEADING_ROWS
        else {}
    )
    types |= infer_column_types(
        df, [column for column in unknown_columns if types.get(column) != "string"]
    )
    return df.withColumns(
        {
            column: read_column(column).cast(dtype or "string")
            for column, dtype in types.items()
        }
    )
