"""Month-over-month drift in column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import truncate_to_month
from vouchline.operators.frames import alias_columns
from vouchline.operators.profiling import UnpivotedTable
from vouchline.schema import REFERRALS
from vouchline.sources.exports import read_usable


def profile_by_month(df: DataFrame, time_column: str) -> DataFrame:
    """Count nulls, distinct values and first-seen values per ``month`` and column.

    Both windows run over aggregated counts, so each window partition has at most one row per month.
    """
    unpivoted = UnpivotedTable(df)
    first_seen = F.min("month").over(Window.partitionBy("column_no", *unpivoted.slots))
    monthly_stats = (
        unpivoted.frequencies(month=truncate_to_month(F.col(time_column)))
        .withColumn("first_seen", first_seen)
        .groupBy("month", "column_no")
        .agg(
            *alias_columns(
                row_count="sum(frequency)",
                null_count="sum(if(filled, 0, frequency))",
                distinct_count="count_if(filled)",
                new_values="count_if(filled AND month = first_seen)",
            )
        )
        .withColumn("null_share", F.expr("null_count / row_count"))
    )
    month_window = Window.partitionBy("column_no").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    return monthly_stats.select(
        "month",
        unpivoted.column_name(),
        "row_count",
        "null_count",
        "distinct_count",
        "null_share",
        F.when(is_consecutive_month, F.lag("null_share").over(month_window)).alias(
            "previous_null_share"
        ),
        "new_values",
    )


def monthly_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile referrals by month to track drift in each column's null rate."""
    referrals = read_usable(spark, data_dir, REFERRALS).distinct()
    return profile_by_month(referrals, "referral_at").withColumnRenamed(
        "month", "referral_month"
    )
