"""Test the I/O amplification of large jobs (bytes shuffled and written per input byte) on synthetic data."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_referral_log,
    create_df,
    make_user_log,
    make_transaction,
    make_source_tables,
    make_referral,
    write_csv_tables,
    write_tables,
)
from tests.stages import collect_stage_metrics
from vouchline.expected import load_expected_sql
from vouchline.functions.compact import compact, expand
from vouchline.plans.batch import run_batch
from vouchline.plans.validation.history import verdict_history
from vouchline.sources.report_csv import read_report_csv, write_report_csv

NUM_REFERRALS = 20_000


@pytest.fixture(autouse=True)
def only_tiny_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "32k"})


@pytest.fixture(scope="module")
def exports() -> dict:
    rng = random.Random(3)
    ids = [[rng.randbytes(16).hex() for _ in range(5)] for _ in range(NUM_REFERRALS)]
    timestamps = [
        str(datetime(2025, 3, 11) + timedelta(seconds=n)) for n in range(NUM_REFERRALS)
    ]
    names = ["vel\noru" if n % 100 == 0 else "vel oru" for n in range(NUM_REFERRALS)]
    return make_source_tables(
        user_referrals=[
            make_referral(
                referral_id,
                referee_id=referee_id,
                referee_name=name,
                referee_phone=phone,
                referrer_id=referrer_id,
                transaction_id=transaction_id,
            )
            for (
                referral_id,
                referee_id,
                phone,
                referrer_id,
                transaction_id,
            ), name in zip(ids, names)
        ],
        user_referral_logs=[make_referral_log(row[0]) for row in ids[::4]],
        paid_transactions=[
            make_transaction(row[4], transaction_at=ts)
            for row, ts in zip(ids, timestamps)
        ],
        user_logs=[make_user_log(row[3]) for row in ids[::2]],
    )


def measure_io_bytes(spark, action: Callable[[], object]) -> int:
    """Run the action and return its total shuffle write, disk spill and output bytes."""
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in collect_stage_metrics(spark, action)
    )


def get_folder_size(folder: str) -> int:
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


def test_compact_encoding_round_trips_without_collisions(spark):
    digest = b"sixteen letters!".hex()
    texts = [
        None,
        "",
        "\0",
        "é" * 8,
        "é" * 16,
        "sixteen letters",
        "sixteen letters\0",
        "sixteen letters!",
    ]
    texts += [
        digest,
        digest.upper(),
        digest[1:],
        digest[1:] + "\n",
        digest + "0",
        digest * 2,
        "0" * 32,
        "\0" * 16,
    ]
    encoded_df = create_df(
        spark, [(text,) for text in texts], "text string"
    ).withColumn("short", compact(F.col("text")))
    assert_same_rows(
        encoded_df.select("text", expand(F.col("short"))), zip(texts, texts)
    )
    assert encoded_df.select("short").distinct().count() == len(texts)


def test_batch_run_has_bounded_io_amplification(spark, tmp_path, exports):
    input_dir = write_csv_tables(tmp_path / "input", **exports)
    io_bytes = measure_io_bytes(
        spark, lambda: run_batch(spark, input_dir, str(tmp_path / "output"))
    )
    assert (
        get_folder_size(tmp_path / "output") < io_bytes < 4 * get_folder_size(input_dir)
    )


def test_batch_report_joins_on_compact_ids_and_outputs_full_ids(
    spark, tmp_path, exports, monkeypatch
):
    io_bytes, verdicts = [], {}

    def write_and_measure(*args, **kwargs):
        io_bytes.append(
            measure_io_bytes(
                spark, lambda: verdicts.update(write_report_csv(*args, **kwargs))
            )
        )
        return verdicts

    monkeypatch.setattr("vouchline.plans.batch.write_report_csv", write_and_measure)
    run_batch(spark, write_csv_tables(tmp_path / "input", **exports), str(tmp_path))
    data_dir = write_tables(tmp_path / "data", **exports)
    assert_matches_sql(
        read_report_csv(spark, str(tmp_path)),
        data_dir,
        load_expected_sql("validate_referrals"),
    )
    assert (
        get_folder_size(tmp_path / "report")
        < io_bytes[0]
        < 2.9 * get_folder_size(tmp_path / "report")
    )


def test_verdict_history_shuffles_only_columns_used_by_rules(spark, tmp_path, exports):
    data_dir = write_tables(tmp_path / "data", **exports)
    output_dir = str(tmp_path / "history")
    io_bytes = measure_io_bytes(
        spark, lambda: verdict_history(spark, data_dir).write.parquet(output_dir)
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), data_dir, load_expected_sql("verdict_history")
    )
    assert get_folder_size(output_dir) < io_bytes < 10 * get_folder_size(data_dir)
