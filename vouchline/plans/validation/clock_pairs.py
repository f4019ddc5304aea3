"""Find referral-payment pairs whose ordering or same-month check differs between UTC and local time.

Most transaction ids have one or two payments and are joined directly to their referrals. High fan-out
ids, such as placeholders, are joined only on the time buckets where UTC and local time can disagree:

* the same UTC or local month, if only one of the two crosses a month boundary on conversion;
* opposite sides of a backward offset transition (e.g. the end of DST), within the overlap;
* an unknown timezone, where the local checks fail, from the referral's month onward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions.clock import (
    UNKNOWN_TIMEZONE,
    resolve_timezone,
    to_local_time,
    truncate_to_month,
    timezone_or_unknown,
)
from vouchline.functions.logic import is_true
from vouchline.operators.frames import filter_without_pushdown, alias_columns
from vouchline.operators.joins import find_fan_out_keys, join, skew_join
from vouchline.sources.scratch import materialize

_KEY = "transaction_id"
_PAIR_COLUMNS = (
    "referral_id",
    _KEY,
    "referral_at",
    "transaction_at",
    "timezone_transaction",
)
# No timezone has ever shifted back by more than a day.
_MAX_OFFSET_CHANGE = "INTERVAL 25 HOURS"


def compare_utc_and_local(referrals: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the distinct mismatched pairs, with the results of both checks in UTC and local time."""
    referrals = referrals.select("referral_id", _KEY, "referral_at").distinct()
    payments = payments.select(
        _KEY, "transaction_at", "timezone_transaction"
    ).distinct()
    fan_out_keys = find_fan_out_keys(payments, [_KEY])
    if not fan_out_keys.count:
        return _filter_mismatches(join(referrals, payments, _KEY, "inner"))
    regular_pairs = join(
        referrals, join(payments, fan_out_keys.rows, _KEY, "anti"), _KEY, "inner"
    )
    skewed_pairs = _candidate_pairs(
        *(join(df, fan_out_keys.rows, _KEY, "semi") for df in (referrals, payments))
    )
    return _filter_mismatches(regular_pairs.unionByName(skewed_pairs))


def _filter_mismatches(pairs: DataFrame) -> DataFrame:
    referral_at = F.col("referral_at")
    transaction_at = F.col("transaction_at")
    zone = F.col("zone")
    localized = pairs.withColumn(
        "zone", resolve_timezone("timezone_transaction")
    ).withColumns(
        {
            "local_referred": to_local_time(referral_at, zone),
            "local_paid": to_local_time(transaction_at, zone),
        }
    )
    local_referral_at = F.col("local_referred")
    local_transaction_at = F.col("local_paid")
    check_results = localized.select(
        *_PAIR_COLUMNS,
        *alias_columns(
            utc_after=transaction_at > referral_at,
            local_after=is_true(local_transaction_at > local_referral_at),
            utc_same_month=_same_month(referral_at, transaction_at),
            local_same_month=_same_month(local_referral_at, local_transaction_at),
        ),
    )
    return filter_without_pushdown(
        check_results,
        F.expr("utc_after <> local_after OR utc_same_month <> local_same_month"),
    )


def _candidate_pairs(referrals: DataFrame, payments: DataFrame) -> DataFrame:
    """Expand each referral to its payments' timezones, then join to the payments by time bucket."""
    referral_at = F.col("referral_at")
    transaction_at = F.col("transaction_at")
    zone = F.col("zone")
    payments = materialize(
        payments.withColumn(
            "clock", timezone_or_unknown("timezone_transaction")
        ).withColumns(
            {
                "zone": resolve_timezone("clock"),
                "blind_month": F.when(
                    F.col("clock") == UNKNOWN_TIMEZONE,
                    truncate_to_month(transaction_at),
                ),
            }
        )
    )
    payment_zones = payments.select(_KEY, "clock", "zone", "blind_month").distinct()
    bucketed_referrals = skew_join(referrals, payment_zones, _KEY, "inner").select(
        *referrals.columns,
        "clock",
        F.explode(_time_buckets(referral_at, seeks=True)).alias("place"),
    )
    bucketed_payments = payments.withColumn(
        "place", F.explode(_time_buckets(transaction_at, seeks=False))
    )
    joined = skew_join(
        bucketed_referrals, bucketed_payments, [_KEY, "clock", "place"], "inner"
    )
    month_checks_agree = _same_month(referral_at, transaction_at) == _same_month(
        to_local_time(referral_at, zone), to_local_time(transaction_at, zone)
    )
    return joined.filter(
        (F.col("place.kind") != "repeated time") | month_checks_agree
    ).select(*_PAIR_COLUMNS)


def _time_buckets(timestamp: Column, seeks: bool) -> Column:
    """Return an array of time buckets to use as join keys.

    A payment (``seeks=False``) gets its own buckets. A referral (``seeks=True``) gets the buckets to
    probe for payments on the other side of a month boundary or offset transition.
    """
    zone = F.col("zone")

    def make_bucket(kind: str, day: Column, side: Column) -> Column:
        return F.struct(
            *alias_columns(kind=F.lit(kind), day=day, side=side.cast("int"))
        )

    def utc_offset(instant: Column) -> Column:
        return to_local_time(instant, zone) - instant

    months = {
        "utc month": truncate_to_month(timestamp),
        "local month": truncate_to_month(to_local_time(timestamp, zone)),
    }
    month_shift = F.signum(F.datediff(*months.values()))
    month_boundary_buckets = [
        F.when(
            zone.isNotNull(),
            make_bucket(kind, month, F.pmod(month_shift + step, F.lit(3))),
        )
        for kind, month in months.items()
        for step in ((1, 2) if seeks else (0,))
    ]
    current_offset = utc_offset(timestamp)
    max_change = F.expr(_MAX_OFFSET_CHANGE)
    next_offset = utc_offset(timestamp + max_change)
    previous_offset = utc_offset(timestamp - max_change)
    is_first_occurrence = (next_offset < current_offset) & (
        utc_offset(timestamp + (current_offset - next_offset)) < current_offset
    )
    is_second_occurrence = (previous_offset > current_offset) & (
        utc_offset(timestamp - (previous_offset - current_offset)) > current_offset
    )
    side = is_second_occurrence if seeks else is_first_occurrence
    overlap_buckets = [
        F.when(
            is_first_occurrence | is_second_occurrence,
            make_bucket(
                "repeated time", F.date_add(timestamp.cast("date"), days), side
            ),
        )
        for days in ((-2, -1, 0, 1, 2) if seeks else (0,))
    ]
    unknown_zone_month = F.col("blind_month")
    unknown_zone_bucket = F.when(
        truncate_to_month(timestamp) <= unknown_zone_month,
        make_bucket("unknown zone", unknown_zone_month, F.lit(0)),
    )
    return F.array_compact(
        F.array(*month_boundary_buckets, *overlap_buckets, unknown_zone_bucket)
    )


def _same_month(left: Column, right: Column) -> Column:
    return is_true(truncate_to_month(left) == truncate_to_month(right))
