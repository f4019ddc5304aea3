"""Detect hot keys, which have more rows than one task should handle, and process them separately."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.text import quoted

# Maximum number of hot keys collected to the driver; any other key then holds under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Samples are sized to contain about this many rows of a key at the detection threshold.
_SAMPLED_ROWS_PER_KEY = 16


@dataclass(frozen=True)
class SkewLimits:
    """Thresholds for splitting a key's rows across tasks. They never affect results."""

    rows_per_task: int = 250_000
    small_input_bytes: int = 16 * 1024 * 1024
    paired_rows: int = 1000
    """Above this many matches, jobs count them instead of generating every pair, where possible."""

    fan_out: int = 64
    """Above this many matches per row, a join is split by output rows rather than input rows."""

    @classmethod
    def of(cls, spark: SparkSession) -> SkewLimits:
        """Read the limits from the session's ``spark.vouchline.skew`` config, falling back to the defaults."""
        return cls(
            int(
                spark.conf.get(
                    "spark.vouchline.skew.rowsPerTask", str(cls.rows_per_task)
                )
            ),
            int(
                spark.conf.get(
                    "spark.vouchline.skew.smallInputBytes", str(cls.small_input_bytes)
                )
            ),
            int(
                spark.conf.get("spark.vouchline.skew.pairedRows", str(cls.paired_rows))
            ),
            int(spark.conf.get("spark.vouchline.skew.fanOut", str(cls.fan_out))),
        )


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on file sizes. No data is read."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to ignore skew."""
    return estimated_bytes(rows) < SkewLimits.of(rows.sparkSession).small_input_bytes


def find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int, *, distinct: bool = False
) -> DataFrame:
    """Return the non-null keys with more than ``threshold`` rows, with their row counts in ``key_rows``.

    Counts are estimated from a sample and only affect the query plan. With ``distinct``, deduplicated rows are
    sampled by hash, so the filter is pushed below the deduplication shuffle and avoids most of its cost.
    """
    sample_interval = max(threshold // _SAMPLED_ROWS_PER_KEY, 1)
    if distinct:
        sampled = rows.filter(
            F.pmod(F.xxhash64(*map(quoted, rows.columns)), sample_interval) == 0
        )
    else:
        sampled = rows.select(*keys).sample(1 / sample_interval, seed=0)
    counts = (
        sampled.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg((F.count("*") * sample_interval).alias("key_rows"))
    )
    return counts.filter(F.col("key_rows") > threshold)


def find_hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Map the most frequent keys that exceed the per-task row limit to the number of tasks each needs."""
    if is_small(rows):
        return {}
    rows_per_task = SkewLimits.of(rows.sparkSession).rows_per_task
    counts = (
        find_frequent_keys(rows, [key], rows_per_task)
        .orderBy(F.desc("key_rows"))
        .take(_MAX_HOT_KEYS)
    )
    return {value: math.ceil(row_count / rows_per_task) for value, row_count in counts}


def apply_per_key(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, is_skewed)`` to the rows with a non-null key. It must process keys independently.

    Regular keys are repartitioned by key first, so that all of the transform's aggregations and windows
    share one shuffle. Hot keys keep their existing partitioning, so each aggregation combines their rows
    map-side before shuffling on all of its grouping columns.
    """
    rows = rows.filter(F.col(key).isNotNull())
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return transform(rows.repartition(key), False)
    if len(hot_keys) == _MAX_HOT_KEYS:
        return transform(rows, True)
    is_hot_key = F.col(key).isin(*hot_keys)
    regular_result = transform(rows.filter(~is_hot_key).repartition(key), False)
    return regular_result.unionByName(transform(rows.filter(is_hot_key), True))
