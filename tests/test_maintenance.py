"""Tests for failure recovery and idempotency of table maintenance. All failures are injected."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, to_multiset, run_sql
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    make_referral_log,
    create_df,
    make_user_log,
    make_transaction,
    make_source_tables,
    make_referral,
    create_tables,
    write_tables,
)
from tests.stages import count_input_rows
from vouchline import jobs
from vouchline.expected import load_expected_sql
from vouchline.plans.maintenance.backfill import MONTH, MonthlyReportTable, backfill
from vouchline.plans.maintenance.refresh import (
    refresh_report,
    report_table,
    store_report,
)
from vouchline.plans.maintenance.upsert import (
    latest_referrals_table,
    merge_referrals,
    initialize_table,
)
from vouchline.sources.exports import read_tables
from vouchline.sources.scratch import ScratchTable
from vouchline.sources.stored import BatchTable, KeyedTable

SCHEMA = "key string, value int"


def list_parquet_files(folder: Path) -> set[Path]:
    return set(filter(Path.is_file, folder.rglob("*.parquet")))


def test_keyed_table_preserves_rows_after_failed_write_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    assert not table.exists() and table.read().isEmpty()
    table.replace_all(
        create_df(spark, [("a", 1), ("a", 2), ("b", 1), ("c", 1)], SCHEMA)
    )
    table.replace_keys(create_df(spark, [("a", 3), ("d", 1), ("d", 1)], SCHEMA))
    committed_rows = [("a", 3), ("b", 1), ("c", 1), ("d", 1), ("d", 1)]

    failing_df = spark.range(1).select(
        F.lit("b").alias("key"), F.raise_error("stop").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace_keys(failing_df)
    assert_same_rows(table.read(), committed_rows)

    table.replace_keys(create_df(spark, [("a", 4)], SCHEMA))
    assert_same_rows(table.read(), [("a", 4), *committed_rows[1:]])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_batch_table_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        stored_df = table.append(create_df(spark, [("a", batch_id)], SCHEMA), batch_id)
    assert_same_rows(stored_df, [("a", 1)])
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert_same_rows(table.read(before=1), [("a", 0)])


def test_batch_table_reads_from_compacted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, split_by="value", merge_every=3)
    rows = [(str(batch_id), batch_id % 2) for batch_id in range(13)]
    for batch_id, row in enumerate(rows):
        table.append(create_df(spark, [row], SCHEMA), batch_id)
    batch_dirs = {Path(file).parents[2].name for file in table.read().inputFiles()}
    assert batch_dirs == {"batches_0_8", "batches_9_11", "batches_12_12"}
    assert_same_rows(table.read(), rows)
    assert_same_rows(table.read(before=8, parts={1}), rows[1:8:2])


def test_scratch_table_is_stored_in_checkpoint_dir_until_replaced(spark):
    original = ScratchTable(spark.range(5), counted=F.col("id") > 1)
    table_dir = Path(original.rows.inputFiles()[0].removeprefix("file://")).parent
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert original.count == 3 and table_dir.parent == Path(
        checkpoint_dir.removeprefix("file:")
    )
    replacement = ScratchTable(original.rows, replaces=original)
    assert replacement.count == replacement.rows.count() == 5 and not table_dir.exists()


def test_upserts_are_commutative_and_idempotent(spark, tmp_path):
    def create_referrals_df(*rows: tuple):
        referrals = [
            make_referral(referral_id, updated_at=day, referee_name=name)
            for referral_id, day, name in rows
        ]
        return create_tables(spark, user_referrals=referrals).usable("user_referrals")

    initial_df = create_referrals_df(
        ("kept", "2025-02-01", "b"), ("tied", "2025-02-01", "a"), ("blanked", None, "a")
    )
    first_batch_df = create_referrals_df(
        ("kept", "2025-01-01", "z"),
        ("new", "2025-01-01", "a"),
        ("tied", "2025-02-01", "b"),
    )
    second_batch_df = create_referrals_df(
        ("kept", "2025-02-01", None),
        ("new", "2025-01-02", "b"),
        ("blanked", "2025-01-01", None),
    )
    for name, batches in (
        ("forward", [first_batch_df, second_batch_df, first_batch_df]),
        ("backward", [second_batch_df, first_batch_df]),
    ):
        table = latest_referrals_table(spark, str(tmp_path / name))
        initialize_table(table, initial_df)
        for batch_df in batches:
            merge_referrals(table, batch_df)
        assert_same_rows(
            table.read().select("referral_id", "referee_name", "change_kind"),
            [
                ("kept", "b", "unchanged"),
                ("tied", "b", "updated"),
                ("blanked", None, "updated"),
                ("new", "b", "inserted"),
            ],
        )


def test_incremental_refresh_matches_full_report_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    rows = make_edge_case_tables()
    late_rows = {name: table[4::25] for name, table in rows.items()}
    initial_rows = {
        name: [row for i, row in enumerate(rows[name]) if i % 25 != 4] for name in rows
    }
    initial_dir = write_tables(tmp_path / "early", **initial_rows)
    before = defaultdict(list)
    after = defaultdict(list)
    for report, data_dir in ((before, initial_dir), (after, odd_dir)):
        for row in run_sql(data_dir, load_expected_sql("validate_referrals"))[1]:
            report[row[0]].append(row)
    change_kinds = {
        key: (
            "new"
            if key not in before
            else (
                "unchanged"
                if to_multiset(current_rows) == to_multiset(before[key])
                else "changed"
            )
        )
        for key, current_rows in after.items()
    }
    assert set(change_kinds.values()) == {"new", "unchanged", "changed"}

    table = report_table(spark, str(tmp_path / "output"))
    store_report(table, read_tables(spark, initial_dir))
    initial_files = list_parquet_files(tmp_path / "output")
    for _ in range(2):
        refresh_report(
            table, read_tables(spark, odd_dir), create_tables(spark, **late_rows)
        )
        assert_same_rows(
            table.read(),
            [(*row, change_kinds[key]) for key in after for row in after[key]],
        )
    assert initial_files < list_parquet_files(tmp_path / "output")


def test_store_and_refresh_scan_each_lookup_once_and_leave_nothing_cached(
    spark, tmp_path
):
    rows_per_lookup = 1000
    rows = make_source_tables(
        user_referrals=[
            make_referral(),
            make_referral(),
            make_referral("r2", referrer_id=None, transaction_id=None),
            make_referral(None),
        ],
        user_referral_logs=[make_referral_log(), make_referral_log(None)]
        * (rows_per_lookup // 2),
        paid_transactions=[
            make_transaction(transaction_location=str(i))
            for i in range(rows_per_lookup)
        ],
        user_logs=[make_user_log(), make_user_log(None)] * (rows_per_lookup // 2),
    )
    data_dir = write_tables(
        tmp_path / "data",
        **rows | {"paid_transactions": [make_transaction()] * rows_per_lookup},
    )
    table = report_table(spark, str(tmp_path))
    source_tables = read_tables(spark, data_dir)
    updates = create_tables(spark, user_referrals=[make_referral()])
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        count_input_rows(spark, lambda: store_report(table, source_tables))
        // rows_per_lookup
        == 3
    )
    assert (
        count_input_rows(spark, lambda: refresh_report(table, source_tables, updates))
        // rows_per_lookup
        == 3
    )
    assert_matches_sql(
        table.read().drop("change_kind"),
        data_dir,
        load_expected_sql("validate_referrals"),
    )

    skewed_dir = write_tables(tmp_path / "hot", **rows)
    store_report(table, read_tables(spark, skewed_dir))
    assert_matches_sql(
        table.read().drop("change_kind"),
        skewed_dir,
        load_expected_sql("validate_referrals"),
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids


def test_backfill_treats_sentinel_dates_as_regular_dates(spark, tmp_path):
    expected_months = {
        "0001-01-01": "0001-01-01",
        "1582-10-10": "1582-10-01",
        "9999-12-31": "9999-12-01",
    }
    expected_months |= {
        "0001-01-01T00:00:00+07:00": "0000-12-01",
        "9999-12-31T23:59:59-07:00": "+10000-01-01",
    }
    data_dir = write_tables(
        tmp_path,
        user_referrals=[
            make_referral(referral_at=timestamp) for timestamp in expected_months
        ],
    )
    counts_df = jobs.backfill_report_by_month(spark, data_dir).withColumn(
        MONTH, F.col(MONTH).cast("string")
    )
    assert_same_rows(
        counts_df, [(month, 1, 0, 1) for month in expected_months.values()]
    )


def test_backfill_resumes_and_rebuilds_individual_partitions(
    spark, tmp_path, monkeypatch
):
    january, february, march = months = [f"2025-0{month}-01" for month in (1, 2, 3)]
    referrals = [make_referral(month, referral_at=month) for month in months]
    source_tables = create_tables(spark, **make_source_tables(user_referrals=referrals))
    target = MonthlyReportTable(spark, str(tmp_path))

    def fail_after_january(report_df, month):
        if month != january:
            raise InterruptedError
        MonthlyReportTable.write(target, report_df, month)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, "write", fail_after_january)
        backfill(target, source_tables)
    assert target.complete_months() == {january}
    january_files = list_parquet_files(tmp_path)

    assert backfill(target, source_tables) == [february, march]
    assert backfill(target, source_tables) == []
    all_files = list_parquet_files(tmp_path)
    assert january_files < all_files

    assert backfill(target, source_tables, rebuild=[date(2025, 2, 14)]) == [february]
    assert {file.parent.name for file in all_files ^ list_parquet_files(tmp_path)} == {
        f"referral_month={february}"
    }
    assert_same_rows(
        target.read().select("referral_id", "referral_month"),
        [(month, date.fromisoformat(month)) for month in months],
    )


def test_rebuilding_month_without_referrals_removes_stale_rows(spark, tmp_path):
    january_referral = make_referral("kept", referral_at="2025-01-05")
    february_referral = make_referral(referral_at="2025-02-05")
    target = MonthlyReportTable(spark, str(tmp_path))
    backfill(
        target,
        create_tables(spark, user_referrals=[january_referral, february_referral]),
    )
    assert (
        backfill(
            target,
            create_tables(spark, user_referrals=[january_referral]),
            rebuild=[date(2025, 2, 1)],
        )
        == []
    )
    assert_same_rows(target.read().select("referral_id"), [("kept",)])


def test_interrupted_erasure_can_be_retried_without_leaving_stale_files(
    spark, tmp_path, monkeypatch, caplog
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    members = [
        make_user_log("gone", phone_number="old"),
        make_user_log("gone", id=2, is_deleted="true"),
        make_user_log(name="Stays"),
    ]
    referrals = [
        make_referral(referee_phone="old"),
        make_referral(),
        make_referral("r2", referrer_id="gone", referee_name="Guest"),
    ]
    write_tables(data_dir, user_logs=members, user_referrals=referrals)
    raw_files = list_parquet_files(data_dir)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("vouchline.plans.maintenance.erasure.log.info", raise_interrupted)
        jobs.erase_deleted_members(spark, str(data_dir), str(output_dir))
    with caplog.at_level("INFO", "vouchline"):
        result_df = jobs.erase_deleted_members(spark, str(data_dir), str(output_dir))
    assert_same_rows(
        result_df.select("person_name"), [("Stays",), ("Guest",), *[(None,)] * 4]
    )
    assert (
        "erased 2 rows of user_logs" in caplog.text
        and "erased 2 rows of user_referrals" in caplog.text
    )
    assert list_parquet_files(output_dir) == {
        Path(file.removeprefix("file://")) for file in result_df.inputFiles()
    }
    assert list_parquet_files(data_dir) == raw_files
