"""Test that hot keys are distributed across tasks without changing results."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import create_df
from vouchline.operators.graph.components import with_component_totals
from vouchline.operators.joins import join, skew_join
from vouchline.operators.sequences import (
    add_sequence_columns,
    as_of_join,
    add_next_event_time,
)
from vouchline.operators.skew import find_hot_keys, is_small, apply_per_key
from vouchline.session import configure_session


@pytest.fixture
def shuffled_joins(spark, settings):
    configure_session(spark)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id()).agg(F.count("note")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_left_key_is_split_when_right_side_is_aggregated(
    spark, shuffled_joins, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    left_df = spark.range(40_000, numPartitions=8).selectExpr(
        "nullif(if(id % 2 = 0, 0, id), -1) AS key", "md5(string(id)) AS text"
    )
    right_df = left_df.groupBy("key").count()
    joined_df = join(left_df, right_df, "key").withColumn(
        "note", F.concat("text", "count")
    )
    assert largest_task_share(joined_df) < 0.2


def test_null_keys_are_distributed_across_partitions(spark, shuffled_joins):
    left_df = spark.range(8000).selectExpr("if(id % 4 = 0, id, NULL) AS key", "id")
    joined_df = join(
        left_df, left_df.selectExpr("key", "id AS other"), "key", scatter_by="id"
    )
    assert joined_df.count() == 8000
    assert (
        largest_task_share(joined_df.withColumn("note", F.coalesce("other", "id")))
        < 0.2
    )


def test_hot_right_key_is_split_without_changing_join_result(
    spark, shuffled_joins, tiny_tasks
):
    keys = ["hot", "hot", "same", "cold", "none", None]
    left_df = create_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key string, id int"
    )
    right_rows = (
        [("hot", note) for note in range(400)]
        + [("same", 0)] * 9
        + [("cold", 1), (None, 2)]
    )
    right_df = create_df(spark, right_rows, "key string, note int")
    assert find_hot_keys(right_df, "key") == {"hot": 100, "same": 3}
    joined_df = skew_join(left_df, right_df, "key", scatter_by="id")
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.3


def test_joining_totals_to_giant_component_avoids_skew(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    members_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS node", "id DIV 39990 AS component"
    )
    totals_df = members_df.groupBy("component").agg(F.count("*").alias("note"))
    assert largest_task_share(with_component_totals(members_df, totals_df)) < 0.2


def test_hot_key_detection_skips_small_inputs(spark, sample_dir, settings):
    logs_df = spark.read.parquet(f"{sample_dir}/user_referral_logs.parquet")
    settings({"spark.vouchline.skew.rowsPerTask": 400})
    assert is_small(logs_df) and not find_hot_keys(logs_df, "user_referral_id")
    settings({"spark.vouchline.skew.smallInputBytes": 1000})
    assert (
        not is_small(logs_df) and len(find_hot_keys(logs_df, "user_referral_id")) == 1
    )


@pytest.mark.parametrize("crowded", [False, True, "as found"])
def test_sequence_columns_are_independent_of_key_splitting(spark, tiny_tasks, crowded):
    rng = random.Random(11)
    keys = rng.choices(["hot"] * 12 + ["steady"] * 12 + list("abcixyz"), k=600) + [
        "single"
    ]
    rows = [
        (
            key,
            position,
            "same" if key == "steady" else rng.choice(["on", "on", "on", "off", None]),
        )
        for position, key in enumerate(keys)
    ]
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        history, run_no, previous = list(group), 0, None
        for row in history:
            run_no += previous != row[2:]
            expected.append(
                (*row, run_no, previous, history[0][2:], row == history[-1])
            )
            previous = row[2:]
    df = create_df(spark, rows, "key string, place int, state string")

    def add_sequences(subset_df, is_skewed: bool):
        return add_sequence_columns(
            subset_df, "key", ["place"], state=["state"], crowded=is_skewed
        )

    result_df = (
        apply_per_key(df, "key", add_sequences)
        if crowded == "as found"
        else add_sequences(df, crowded)
    )
    assert_same_rows(
        result_df.select(*df.columns, "run_no", "previous", "first", "is_last"),
        expected,
    )


def test_next_event_time_matches_brute_force(spark, tiny_tasks):
    rng = random.Random(13)
    keys = ["hot"] * 60 + [f"cold{i}" for i in range(60)]
    points, events = (
        [(rng.choice(keys), rng.randrange(40)) for _ in range(150)] for _ in range(2)
    )
    expected = [
        (
            key,
            start,
            min(
                (
                    time
                    for event_key, time in events
                    if event_key == key and time > start
                ),
                default=None,
            ),
        )
        for key, start in points
    ]
    dfs = create_df(spark, points, "key string, start int"), create_df(
        spark, events, "key string, time int"
    )
    assert_same_rows(add_next_event_time(*dfs, "key", "start", "time"), expected)


def test_as_of_join_matches_brute_force(spark, tiny_tasks):
    rng = random.Random(17)
    keys = ["hot"] * 40 + [None, *"abcxyz"]
    times = [None, *range(40)]
    points = [(rng.choice(keys), rng.choice(times), note) for note in range(400)]
    versions = sorted(
        {(rng.choice(keys[38:]), rng.choice(times)) for _ in range(16)}, key=repr
    )

    def get_version_as_of(key, time):
        start_times = [
            since
            for version_key, since in versions
            if None not in (key, time, since) and version_key == key
        ]
        return max((since for since in start_times if since <= time), default=None)

    dfs = create_df(spark, points, "key string, time int, note int"), create_df(
        spark, versions, "key string, since int"
    )
    joined_df = as_of_join(*dfs, "key", at="time", since="since")
    assert_same_rows(
        joined_df.select("note", "version.since"),
        [(note, get_version_as_of(key, time)) for key, time, note in points],
    )
