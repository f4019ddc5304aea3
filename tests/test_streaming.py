"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    make_referral_log,
    create_df,
    make_transaction,
    make_referral,
    write_tables,
)
from vouchline import jobs
from vouchline.expected import load_expected_sql
from vouchline.schema import LEADS, LOGS, PAYMENTS, REFERRALS
from vouchline.sources.storage import Storage
from vouchline.streaming.referrals import (
    match_batch,
    get_payment_matches_table,
    start_payment_matching,
)
from vouchline.streaming.runner import read_raw_stream

# Job name -> (streaming source tables, name of the reference SQL query).
STREAMS = {
    "stream_clean_referral_logs": ([LOGS], "clean_referral_logs"),
    "stream_validate_referrals": ([REFERRALS], "validate_referrals"),
    "stream_grant_state": ([LOGS], "stream_grant_state"),
    "stream_payment_match": ([REFERRALS, PAYMENTS], "stream_payment_match"),
    "stream_retry_sessions": ([LOGS], "stream_retry_sessions"),
    "stream_payment_quality": ([PAYMENTS], "stream_payment_quality"),
    "stream_lead_status": ([LEADS], "stream_lead_status"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_data_and_recovers_from_crash(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    streamed_tables, sql_name = STREAMS[name]
    tables = make_edge_case_tables()
    job = getattr(jobs, name)
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")
    write_tables(
        input_dir, **tables | {table: tables[table][::2] for table in streamed_tables}
    )
    job(spark, str(input_dir), output_dir)
    write_tables(input_dir, **{table: tables[table][1::2] for table in streamed_tables})

    if name != "stream_clean_referral_logs":
        original_touch = Storage.touch

        def crash_after_write(storage: Storage, path: str) -> None:
            original_touch(storage, path)
            raise RuntimeError("a crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Storage, "touch", crash_after_write)
            job(spark, str(input_dir), output_dir)

    assert_matches_sql(
        job(spark, str(input_dir), output_dir), odd_dir, load_expected_sql(sql_name)
    )


def test_single_file_table_can_be_streamed(spark, sample_dir):
    result_df = jobs.stream_grant_state(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, load_expected_sql("stream_grant_state"))


def test_late_event_merges_two_sessions(spark, tmp_path):
    def ingest_logs(*event_times: str):
        logs = [
            make_referral_log(created_at=f"2025-03-09 {event_time}")
            for event_time in event_times
        ]
        input_dir = write_tables(tmp_path / "arrivals", user_referral_logs=logs)
        return jobs.stream_retry_sessions(spark, input_dir, str(tmp_path / "output"))

    assert ingest_logs("02:10:00", "03:10:00").count() == 2
    assert_same_rows(
        ingest_logs("02:40:00", "02:10:00"),
        [("r1", datetime(2025, 3, 9, 2, 10), datetime(2025, 3, 9, 3, 10), 3, 3)],
    )
    assert (
        spark.read.parquet(str(tmp_path / "output/retry_slots/table_version=2")).count()
        == 1
    )


def test_late_event_accesses_only_relevant_history_partitions(spark, tmp_path):
    def process_batch(batch_id: int, *events: tuple) -> None:
        schema = "transaction_id string, referral_id string, happened_at timestamp_ntz"
        match_batch(create_df(spark, events, schema), batch_id, str(tmp_path))

    def get_period_start(period: int) -> datetime:
        return datetime(1970, 1, 1) + timedelta(days=31 * period)

    for batch_id in range(4):
        process_batch(
            batch_id,
            *(
                ("t1", f"r{period}", get_period_start(period))
                for period in range(batch_id, 20, 4)
            ),
        )
    history_dir = tmp_path / "payment_match_history"
    files_before = set(history_dir.rglob("*.parquet"))
    for file in files_before:
        if file.parent.name not in ("table_part=2", "table_part=3", "table_part=4"):
            file.write_text("spoiled for the test, so that reading it would fail")
    process_batch(
        4,
        ("t1", None, get_period_start(3) + timedelta(seconds=5)),
        ("t1", "new", get_period_start(30)),
    )
    assert_same_rows(
        get_payment_matches_table(spark, str(tmp_path))
        .read()
        .select("referral_id", "lag_seconds"),
        [("r3", 5.0)],
    )
    new_files = set(history_dir.rglob("*.parquet")) - files_before
    assert {file.parent.name for file in new_files} == {"table_part=3", "table_part=30"}


def test_query_continues_after_batches_without_valid_rows(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")
    write_tables(input_dir, user_referrals=[make_referral(None)], paid_transactions=[])
    streams = (
        read_raw_stream(spark, str(input_dir), table, bytes_per_batch=1)
        for table in (REFERRALS, PAYMENTS)
    )
    query = start_payment_matching(*streams, output_dir, every="0 seconds")
    try:
        query.processAllAvailable()
        write_tables(
            input_dir,
            user_referrals=[make_referral()],
            paid_transactions=[make_transaction()],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_payment_matches_table(spark, output_dir).read().select(
        "lag_seconds"
    ).collect() == [(86400.25,)]
