from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from vouchline.session import (
    FITTED_PARTITIONS,
    INITIAL_PARTITIONS,
    MAX_SHUFFLE_PARTITIONS,
    MAX_SPLIT_BYTES,
    SESSION_DEFAULTS,
    SMALL_TASK_BYTES,
    run_concurrently,
    scale_shuffle_partitions,
    get_shuffle_partitions,
    small_tasks,
    configure_session,
)
from vouchline.sources.exports import read_table, read_tables
from vouchline.sources.scratch import materialize, new_folder, scratch_scope


def test_configure_session_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    configure_session(session)
    expected = SESSION_DEFAULTS | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g"
    }
    assert {key: session.conf.get(key) for key in expected} == expected


def test_run_concurrently_preserves_order_and_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        results = run_concurrently(
            spark, lambda item: (item, "nightly" in sc.getJobTags()), range(3)
        )
    finally:
        sc.removeJobTag("nightly")
    assert results == [(0, True), (1, True), (2, True)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        new_folder(SimpleNamespace(sparkContext=sc, conf={}), "report")
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_folder(configured_session, "report").startswith(
        "hdfs:///shared/vouchline-report-"
    )


def test_shuffle_partitions_scale_with_input_and_never_decrease(
    spark, sample_dir, settings, monkeypatch
):
    settings({INITIAL_PARTITIONS: 8, FITTED_PARTITIONS: 8})
    monkeypatch.setattr("vouchline.session.INPUT_BYTES_PER_PARTITION", 1000)
    read_tables(spark, sample_dir)
    read_table(spark, sample_dir, "lead_log")
    largest_table_bytes = Path(sample_dir, "user_referrals.parquet").stat().st_size
    assert int(spark.conf.get(INITIAL_PARTITIONS)) == largest_table_bytes // 1000
    scale_shuffle_partitions(spark, 10**15)
    assert int(spark.conf.get(INITIAL_PARTITIONS)) == MAX_SHUFFLE_PARTITIONS


def test_user_configured_shuffle_partitions_are_preserved(spark, settings):
    settings({INITIAL_PARTITIONS: 8})
    scale_shuffle_partitions(spark, 10**15)
    assert spark.conf.get(INITIAL_PARTITIONS) == "8"


def test_small_tasks_scales_partitions_and_restores_config_on_exit(spark, settings):
    original_conf = spark.conf.getAll
    with small_tasks(spark, 1000 * SMALL_TASK_BYTES):
        assert (
            int(spark.conf.get(MAX_SPLIT_BYTES)),
            get_shuffle_partitions(spark),
        ) == (SMALL_TASK_BYTES, 1000)
    assert spark.conf.getAll == original_conf

    settings({MAX_SPLIT_BYTES: "1k", INITIAL_PARTITIONS: 8})
    with small_tasks(spark, 1000 * SMALL_TASK_BYTES):
        assert (
            int(spark.conf.get(MAX_SPLIT_BYTES)),
            get_shuffle_partitions(spark),
        ) == (1024, 8)
    assert spark.conf.get(MAX_SPLIT_BYTES) == "1k"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    preexisting_df = materialize(spark.range(1))
    with scratch_scope():
        with scratch_scope() as scope:
            (temp_df,) = run_concurrently(spark, materialize, [preexisting_df])
            retained_df = scope.keep(temp_df).rows
        assert exists_on_disk(retained_df) and not exists_on_disk(temp_df)
    assert exists_on_disk(preexisting_df) and not exists_on_disk(retained_df)
