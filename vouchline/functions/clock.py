"""Per-row time zone conversion, date truncation and elapsed time.

All timestamps in this package are ``timestamp_ntz`` in UTC unless they are described as local.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.text import quoted

UNKNOWN_TIMEZONE = "unknown"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# IANA names missing from Java's zone list, mapped to equivalents that Java accepts.
_TIMEZONE_ALIASES = {
    "EST": "-05:00",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


def resolve_timezone(column_name: str) -> Column:
    """Resolve a time zone column for ``to_local_time``, returning null for non-IANA names.

    Spark raises on unknown zones and accepts some non-IANA ones, such as ``GMT+7``. The check is
    built as a SQL string because one PySpark call per name would take about a second in total.
    """
    column = quoted(column_name)
    supported_names = ", ".join(f"'{name}'" for name in _get_supported_timezones())
    alias_cases = " ".join(
        f"WHEN {column} = '{alias}' THEN '{target}'"
        for alias, target in _TIMEZONE_ALIASES.items()
    )
    return F.expr(
        f"CASE WHEN {column} IN ({supported_names}) THEN {column} {alias_cases} END"
    )


def timezone_or_unknown(column_name: str) -> Column:
    """Keep names that ``resolve_timezone`` accepts; map the rest, which are equivalent, to ``UNKNOWN_TIMEZONE``."""
    return F.nvl2(
        resolve_timezone(column_name),
        F.col(quoted(column_name)),
        F.lit(UNKNOWN_TIMEZONE),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC. A cast would use the session time zone."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def to_local_time(timestamp: Column, timezone: Column) -> Column:
    """Convert a UTC timestamp to a time zone from ``resolve_timezone``. Return null if either is null."""
    return F.convert_timezone(F.lit("UTC"), timezone, timestamp)


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(timestamp.cast("date"), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time in seconds, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return F.floor(seconds_between(F.expr(_EPOCH), timestamp) / bucket_seconds).cast(
        "bigint"
    )


@cache
def _get_supported_timezones() -> tuple[str, ...]:
    """Return the IANA time zone names supported by the cluster's JVM."""
    query = "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    names = SparkSession.active().sql(query).first()[0].strip("[]").split(", ")
    return tuple(sorted(name for name in names if not name.startswith("SystemV/")))
