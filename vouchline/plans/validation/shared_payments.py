"""Aggregate payments that share a placeholder transaction ID to avoid a many-to-many join with referrals.

The rules only check whether a payment is before, at or after the referral time, and whether it is in the
same month. Relative to a referral, payments therefore fall into nine groups: earlier and later months,
earlier and later hours in its month, seconds in its hour and timestamps in its second, and its exact
timestamp. Running aggregates provide each group's count and one representative payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import (
    resolve_timezone,
    to_local_time,
    truncate_to_month,
    time_bucket_index,
    timezone_or_unknown,
)
from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join
from vouchline.schema import NEW_MEMBERSHIP, PAID, REFUNDED
from vouchline.session import get_shuffle_partitions
from vouchline.sources.scratch import materialize

_LABEL_COLUMNS = ("transaction_id", "transaction_status", "transaction_type")
_GROUP_KEYS = (*_LABEL_COLUMNS, "timezone_transaction")
_PERIODS = ("month", "hour", "second", "instant")


def merge_payments_by_referral_time(
    referrals_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return representative payments per transaction ID and ``referral_at``, with counts in ``payments``."""
    timeline_df = materialize(_build_timeline(referrals_df, payments_df))
    groups_df = union_all(
        _group_by_period(timeline_df, level) for level in range(len(_PERIODS))
    )
    return (
        groups_df.groupBy(*_LABEL_COLUMNS, "referral_at", "month", "side")
        .agg(
            *alias_columns(
                payments="sum(payments)",
                latest="max((transaction_at, timezone_transaction))",
            )
        )
        .select(*_LABEL_COLUMNS, "referral_at", "latest.*", "payments")
    )


def _build_timeline(referrals_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Union the payments and referral times for each group key, and add their local time buckets."""
    # Labels and time zones that no job checks for are equivalent, so collapse them to reduce key cardinality.
    status_col, type_col = map(F.col, _LABEL_COLUMNS[1:])
    payments_df = payments_df.withColumns(
        {
            "transaction_status": F.when(status_col.isin(PAID, REFUNDED), status_col),
            "transaction_type": F.when(type_col == NEW_MEMBERSHIP, type_col),
            "timezone_transaction": timezone_or_unknown("timezone_transaction"),
        }
    )
    times_df = referrals_df.select("transaction_id", "referral_at").distinct()
    # Spark would coalesce the partitions of these narrow rows, unaware that the join fans them out per group key.
    times_df = times_df.repartition(
        get_shuffle_partitions(times_df.sparkSession), *times_df.columns
    )
    referral_times_df = join(
        times_df, payments_df.select(*_GROUP_KEYS).distinct(), "transaction_id", "inner"
    )
    event_time = F.coalesce("transaction_at", "referral_at")
    local_time = F.col("instant")
    period_columns = alias_columns(
        month=truncate_to_month(local_time),
        hour=time_bucket_index(local_time, 3600),
        second=time_bucket_index(local_time, 1),
    )
    return (
        union_all([payments_df, referral_times_df])
        .withColumn(
            "instant",
            to_local_time(event_time, resolve_timezone("timezone_transaction")),
        )
        .select("*", *period_columns)
    )


def _group_by_period(timeline_df: DataFrame, level: int) -> DataFrame:
    """For each referral time, aggregate the payments on each ``side`` of its period within the parent period.

    A window partition has one row per period, so at most a million rows (the microseconds in a second).
    """
    partition_keys = [*_GROUP_KEYS, *_PERIODS[:level]]
    period = _PERIODS[level]
    base_window = Window.partitionBy(*partition_keys)
    label_suffix = "in month" if level else "month"
    windows_by_side = {
        f"earlier {label_suffix}": base_window.orderBy(period).rowsBetween(
            Window.unboundedPreceding, -1
        ),
        f"later {label_suffix}": base_window.orderBy(F.desc(period)).rowsBetween(
            Window.unboundedPreceding, -1
        ),
    }
    if period == "instant":
        windows_by_side["same instant"] = base_window.orderBy(period).rowsBetween(0, 0)
    running_totals = (
        alias_columns(
            side=F.lit(side),
            payments=F.sum("own").over(window),
            transaction_at=F.max("latest").over(window),
        )
        for side, window in windows_by_side.items()
    )
    # A struct join key is null-safe in its fields, and all periods are null for an unknown time zone.
    join_key = F.struct(*partition_keys, period).alias("place")
    groups_df = (
        timeline_df.groupBy(*partition_keys, period)
        .agg(*alias_columns(own="count(transaction_at)", latest="max(transaction_at)"))
        .select(join_key, F.array(*map(F.struct, running_totals)).alias("sides"))
        .select("place", F.inline("sides"))
        .filter("payments > 0")
    )
    referral_times_df = timeline_df.filter("referral_at IS NOT NULL").select(
        "referral_at", join_key
    )
    return (
        join(referral_times_df, groups_df, "place", "inner")
        .select("*", "place.*")
        .drop("place")
    )
