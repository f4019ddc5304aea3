"""Track rejected rows and unparseable values that cleaning would otherwise drop silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.coercion import STRING_PARSERS, read_strict_flag, read_text
from vouchline.functions.text import quoted
from vouchline.operators.cleaning import passes_null_rule
from vouchline.operators.frames import (
    filter_without_pushdown,
    create_literal_df,
    alias_columns,
    union_all,
)
from vouchline.schema import (
    COLUMN_KINDS,
    PAYMENTS,
    RAW_COLUMNS,
    REFERRALS,
    ColumnKind,
    get_null_rule,
)
from vouchline.session import run_concurrently
from vouchline.sources.exports import Tables, read_tables, table_path
from vouchline.sources.scratch import resolve_output_folder
from vouchline.sources.storage import join_path

QUARANTINE_FOLDER = "quarantine"

# Row key columns for tables that do not use ``id``.
_ROW_KEYS = {REFERRALS: "referral_id", PAYMENTS: "transaction_id"}


def find_rejected(typed: DataFrame, name: str) -> DataFrame:
    """Return the distinct rows that fail the table's null rule, with their ``missing_columns``."""
    rule = get_null_rule(name, typed.columns)
    missing_names = (
        F.when(F.isnull(quoted(column)), column) for column in rule.columns
    )
    rejected = filter_without_pushdown(typed, ~passes_null_rule(rule)).distinct()
    return rejected.withColumn("missing_columns", F.concat_ws(",", *missing_names))


def quarantine(tables: Tables, output_dir: str) -> DataFrame:
    """Write each table's full rejected rows to ``<output_dir>/quarantine``; return their keys and missing columns."""
    spark = tables.spark

    def quarantine_table(name: str) -> DataFrame:
        path = table_path(join_path(output_dir, QUARANTINE_FOLDER), name)
        rejected = find_rejected(tables.typed(name), name)
        rejected.write.parquet(path, mode="overwrite")
        key = _ROW_KEYS.get(
            name, "id" if "id" in rejected.columns else rejected.columns[0]
        )
        id_columns = alias_columns(
            table_name=F.lit(name), row_key=F.col(quoted(key)).cast("string")
        )
        return (
            spark.read.schema(rejected.schema)
            .parquet(path)
            .select(*id_columns, "missing_columns")
        )

    return union_all(run_concurrently(spark, quarantine_table, tables.names))


def count_parse_failures(tables: Tables) -> DataFrame:
    """Count missing and unparseable raw values for each column parsed from strings."""
    parsed_columns = {
        table: [
            name
            for name, type_ in columns.items()
            if type_ == "string" and name in COLUMN_KINDS
        ]
        for table, columns in RAW_COLUMNS.items()
    }
    parse_results = union_all(
        tables.raw(table).select(
            F.inline(F.array(*(_parse_outcome(table, name) for name in names)))
        )
        for table, names in parsed_columns.items()
    )
    # Zero-count placeholders keep the columns of empty tables in the output.
    placeholder_rows = create_literal_df(
        tables.spark,
        [
            _column_metadata(table, name) | {"count": 0}
            for table, names in parsed_columns.items()
            for name in names
        ],
        "table_name string, column_name string, read_as string, count bigint",
    )
    return (
        union_all(
            [parse_results.groupBy(*parse_results.columns).count(), placeholder_rows]
        )
        .groupBy("table_name", "column_name", "read_as")
        .agg(
            *alias_columns(
                row_count="sum(count)",
                missing_count="sum(if(missing, count, 0))",
                unreadable_count="sum(if(unreadable IS NULL, 0, count))",
                top_unreadable="min(if(unreadable IS NULL, NULL, (-count, unreadable))).unreadable",
            )
        )
    )


def _column_metadata(table: str, column: str) -> dict[str, str]:
    return {
        "table_name": table,
        "column_name": column,
        "read_as": COLUMN_KINDS[column].value,
    }


def _parse_outcome(table: str, column: str) -> Column:
    """Build a value's parse result struct. Valid values share one result, so they aggregate before the shuffle."""
    kind = COLUMN_KINDS[column]
    parser = read_strict_flag if kind is ColumnKind.FLAG else STRING_PARSERS[kind]
    raw = F.col(column).cast("string")
    text = read_text(raw)
    metadata = {
        name: F.lit(value) for name, value in _column_metadata(table, column).items()
    }
    return F.struct(
        *alias_columns(
            **metadata,
            missing=text.isNull(),
            unreadable=F.when(parser(raw).isNull(), text),
        )
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every row that cleaning drops for nulls and report its missing columns."""
    return quarantine(
        read_tables(spark, data_dir),
        resolve_output_folder(spark, output_dir, "rejects"),
    )


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values coerced to null or false per column, with the most frequent unparseable value."""
    return count_parse_failures(read_tables(spark, data_dir))
