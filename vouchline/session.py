"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that can only be applied at session startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SESSION_DEFAULTS = {
    # Split a skewed join partition at twice the median size, even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Most aggregations have nearly one group per row, so a small first-level hash map would mostly miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Streams never drop late rows, so their state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MAX_CONCURRENT_ACTIONS = 16
# Snappy, Spark's default, only compresses repeated sequences, so it barely shrinks IDs and names.
COMPACT_CODEC = "zstd"

# Bytes of the largest table per initial shuffle partition. The partition count is capped where
# fetching many small shuffle blocks would cost more than spilling.
INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 50_000
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracks the last value this package set for ``INITIAL_PARTITIONS``. Any other value is a user override.
FITTED_PARTITIONS = "spark.vouchline.fittedPartitions"
MIN_FILE_PARTITIONS = "spark.sql.files.minPartitionNum"
MAX_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# Parquet input size for tasks that hold one entry per cell rather than per row.
SMALL_TASK_BYTES = 32 * 1024 * 1024


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_DEFAULTS`` and set the shuffle partition count without overriding existing settings."""
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores if is_local(spark) else max(4 * num_cores, 200)
    for key, value in {
        **SESSION_DEFAULTS,
        "spark.sql.shuffle.partitions": num_partitions,
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit a table's size, unless the user has set it."""
    target_partitions = min(
        table_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    is_user_override = spark.conf.get(INITIAL_PARTITIONS, None) not in (
        None,
        spark.conf.get(FITTED_PARTITIONS, None),
    )
    if target_partitions > get_shuffle_partitions(spark) and not is_user_override:
        spark.conf.set(FITTED_PARTITIONS, target_partitions)
        spark.conf.set(INITIAL_PARTITIONS, target_partitions)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits deterministic across reads in this context, even if the executor count changes."""
    if spark.conf.get(MIN_FILE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(MIN_FILE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(MIN_FILE_PARTITIONS)


@contextmanager
def small_tasks(spark: SparkSession, table_bytes: int) -> Iterator[None]:
    """Temporarily limit input and shuffle partitions to ``SMALL_TASK_BYTES`` for tables up to ``table_bytes``."""
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (MAX_SPLIT_BYTES, INITIAL_PARTITIONS, FITTED_PARTITIONS)
    }
    spark.conf.set(
        MAX_SPLIT_BYTES, min(spark._jconf.filesMaxPartitionBytes(), SMALL_TASK_BYTES)
    )
    scale_shuffle_partitions(
        spark, table_bytes * INPUT_BYTES_PER_PARTITION // SMALL_TASK_BYTES
    )
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(app_name: str = "vouchline") -> SparkSession:
    """Get or create a configured session. The master and its resources are left to ``spark-submit``."""
    return configure_session(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_DEFAULTS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on the items concurrently, so that small tables do not leave the cluster idle.

    Results are returned in input order. The threads inherit the caller's job group, tags and context.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
