from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    create_df,
    make_transaction,
    make_referral,
    create_tables,
    write_tables,
)
from vouchline import jobs
from vouchline.operators.cleaning import clean_table, clean_tables, normalize_timestamps
from vouchline.plans.cleaning.losses import quarantine
from vouchline.schema import TABLE_NAMES, cleaned_columns
from vouchline.sources.exports import read_table


def test_normalizes_column_names_of_empty_table(spark):
    df = create_df(
        spark, [], "` Referral  ID` string, `Created At` string, `a.b` string"
    )
    assert clean_table(df, "notes").dtypes == [
        ("referral__id", "string"),
        ("created_at", "timestamp_ntz"),
        ("a.b", "string"),
    ]


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="collide: user_id"):
        clean_table(create_df(spark, [], "`User ID` string, user_id string"), "notes")


def test_undeclared_tables_keep_rows_with_either_leading_column(spark):
    rows = [("a", None, None), (None, "b", None), ("null", "", "kept nowhere")]
    cleaned_tables = clean_tables(
        {"notes": create_df(spark, rows, "club string, desk string, note string")}
    )
    assert_same_rows(cleaned_tables["notes"], rows[:2])


def test_deduplicates_rows_that_differ_only_in_formatting(spark):
    reformatted_row = make_referral(
        referral_at="2025-03-10T15:00:00+07:00", referral_reward_id="01.0"
    )
    tables = create_tables(
        spark,
        user_referrals=[
            make_referral(),
            reformatted_row,
            make_referral(referee_name="Vel"),
        ],
    )
    assert tables.cleaned("user_referrals").count() == 2


def test_parses_custom_timestamp_formats(spark):
    raw_values = [
        "09/03/2025 02:30",
        "17/03/2025",
        "2025-03-17",
        "31/02/2025",
        "17/03/2025 or so",
    ]
    df = create_df(
        spark, [(text, text) for text in raw_values], "note string, created_at string"
    )
    cleaned_df = clean_table(
        normalize_timestamps(df, ["dd/MM/yyyy", "dd/MM/yyyy HH:mm"]), "notes"
    )
    expected_timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 17),
        datetime(2025, 3, 17),
        None,
        None,
    ]
    assert_same_rows(cleaned_df, zip(raw_values, expected_timestamps))


def test_coerces_already_typed_columns(spark):
    df = spark.sql(
        """SELECT 2e7 AS id, 2.5D AS referral_reward_id, TIMESTAMP '2025-11-02 08:30:00Z' AS created_at,
        DATE '2025-01-02' AS updated_at, true AS is_deleted, boolean(NULL) AS is_reward_granted,
        14 AS reward_value, double('NaN') AS rate"""
    )
    expected = (
        20_000_000,
        None,
        datetime(2025, 11, 2, 8, 30),
        datetime(2025, 1, 2),
        True,
        False,
        14,
    )
    assert_same_rows(clean_table(df, "notes"), [(*expected, None)])


def test_stored_tables_match_schema_and_cleaning_is_idempotent(
    spark, odd_dir, tmp_path
):
    first_run_df = jobs.clean_all_tables(spark, odd_dir, str(tmp_path))
    cleaned_dir = str(tmp_path / "cleaned")
    for name in TABLE_NAMES:
        assert dict(read_table(spark, cleaned_dir, name).dtypes) == cleaned_columns(
            name
        )
    expected_exprs = (
        "table_name",
        "column_count",
        "rows_out",
        "0",
        "0",
        "rows_out",
        "null_cells",
    )
    assert_same_rows(
        jobs.clean_all_tables(spark, cleaned_dir),
        first_run_df.selectExpr(*expected_exprs),
    )


def test_quarantine_stores_full_rejected_rows(spark, tmp_path):
    invalid_row = make_transaction("t2", transaction_at="soon", transaction_type="N/A")
    tables = create_tables(
        spark, paid_transactions=[make_transaction(), invalid_row, invalid_row]
    )
    rejected_df = quarantine(tables, str(tmp_path))
    reason = "transaction_at,transaction_type"
    assert_same_rows(rejected_df, [("paid_transactions", "t2", reason)])
    assert_same_rows(
        read_table(spark, str(tmp_path / "quarantine"), "paid_transactions"),
        [("t2", "PAID", None, "NORTH", "Asia/Jakarta", None, reason)],
    )


def test_title_casing_does_not_deduplicate_referees(spark, tmp_path):
    rows = [
        make_referral(referee_name=name, referee_phone="9fa3c")
        for name in ("d'oru", "D'ORU", "n/a")
    ]
    title_cased_df = jobs.title_case_referees(
        spark, write_tables(tmp_path, user_referrals=rows)
    )
    assert_same_rows(
        title_cased_df, [("r1", name, "9Fa3C") for name in ("D'Oru", "D'Oru", None)]
    )


def test_cleaning_refuses_to_overwrite_input(spark, tmp_path):
    write_tables(tmp_path / "cleaned", user_referrals=[make_referral()])
    with pytest.raises(ValueError, match="their own input"):
        jobs.clean_all_tables(spark, f"{tmp_path.as_uri()}/cleaned/", str(tmp_path))
    assert jobs.clean_referrals(spark, str(tmp_path / "cleaned")).count() == 1
