"""Find labels that fail to match the rules only because of case or surrounding whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.text import strip
from vouchline.operators.frames import alias_columns, union_tables
from vouchline.operators.joins import join
from vouchline.schema import LEADS, MEMBERS, PAYMENTS, REFERRALS
from vouchline.sources.exports import Tables, read_tables
from vouchline.sources.scratch import materialize

# Columns that rules and reports compare or group by exact string value.
LABEL_COLUMNS = {
    REFERRALS: ("referral_source",),
    PAYMENTS: (
        "transaction_status",
        "transaction_location",
        "timezone_transaction",
        "transaction_type",
    ),
    MEMBERS: ("homeclub", "timezone_homeclub"),
    LEADS: (
        "source_category",
        "preferred_location",
        "timezone_location",
        "current_status",
    ),
}


def find_spelling_variants(tables: Tables) -> DataFrame:
    """Return raw labels that match a more frequent spelling after trimming and lowercasing."""
    spellings = materialize(
        union_tables(
            {
                name: _count_spellings(tables.typed(name), LABEL_COLUMNS[name])
                for name in LABEL_COLUMNS
            }
        )
    )
    label_keys = ["folded", "table_name", "column_name"]
    most_frequent = spellings.groupBy(*label_keys).agg(
        *alias_columns(
            usual_spelling="min((-row_count, spelling)).spelling",
            usual_rows="max(row_count)",
        )
    )
    return (
        join(spellings, most_frequent, label_keys, "inner")
        .filter("spelling <> usual_spelling")
        .drop("folded")
    )


def _count_spellings(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        table.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", F.lower(strip(F.col("spelling"))))
    )


def stray_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels such as ``paid`` that differ from the most frequent spelling only in case or padding."""
    return find_spelling_variants(read_tables(spark, data_dir, *LABEL_COLUMNS))
