"""Approximate profiling of the raw exports. Each table is scanned once, and only fixed-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from vouchline.functions.coercion import coerce, read_text
from vouchline.functions.text import quoted
from vouchline.operators.frames import alias_columns, union_tables
from vouchline.schema import LOGS, MEMBERS, REFERRALS, ColumnKind
from vouchline.sources.exports import read_tables

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Join and grouping keys, where data skew is most expensive.
MONITORED_KEYS = {
    REFERRALS: ("referrer_id", "referee_phone", "transaction_id"),
    LOGS: ("user_referral_id",),
    MEMBERS: ("user_id",),
}
HOT_SHARE = 0.005


def sketch_columns(df: DataFrame) -> DataFrame:
    """Compute the exact missing count, maximum string length and approximate distinct count of each raw column."""

    def build_column_stats(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        is_text = isinstance(field.dataType, StringType)
        sketch_input = (
            value if isinstance(field.dataType, LongType) else value.cast("string")
        )
        return F.struct(
            *alias_columns(
                column_name=F.lit(field.name),
                row_count="count(*)",
                missing_count=F.count_if(F.isnull(value)),
                max_length=F.max(F.length(value)) if is_text else "int(NULL)",
                approx_distinct=F.hll_sketch_estimate(
                    F.hll_sketch_agg(sketch_input, DISTINCT_SKETCH_BITS)
                ),
            )
        )

    coerced_df = df.select(
        *(
            coerce(F.col(quoted(field.name)), field.dataType, ColumnKind.TEXT).alias(
                field.name
            )
            for field in df.schema
        )
    )
    stats_df = coerced_df.agg(
        F.array(*map(build_column_stats, df.schema)).alias("columns")
    )
    return stats_df.select(F.inline("columns")).filter("row_count > 0")


def sketch_hot_values(
    df: DataFrame, columns: Sequence[str], share: float = HOT_SHARE
) -> DataFrame:
    """Find all text values with a frequency of at least ``share``, and none below half of ``share``.

    A frequent-items sketch that tracks m values has a count error below 4/m of the rows. It is sized
    for an error below an eighth of ``share``, and the cutoff lies midway between the two bounds.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(32 / share)
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        for name in columns
    )
    return (
        df.select(*(read_text(F.col(quoted(name))).alias(name) for name in columns))
        .agg(*alias_columns(columns=F.array(*sketches), table_rows="count(*)"))
        .select(F.inline("columns"), "table_rows")
        .select(
            "column_name",
            F.inline("frequent").alias("key_value", "approx_rows"),
            "table_rows",
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {0.75 * share} * table_rows")
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile of the raw exports without the cost of cleaning them."""
    tables = read_tables(spark, data_dir)
    return union_tables(
        {name: sketch_columns(tables.raw(name)) for name in tables.names}
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = HOT_SHARE
) -> DataFrame:
    """Find hot keys in the raw exports, such as a placeholder phone number."""
    tables = read_tables(spark, data_dir, *MONITORED_KEYS)
    return union_tables(
        {
            name: sketch_hot_values(tables.raw(name), keys, share)
            for name, keys in MONITORED_KEYS.items()
        }
    )
