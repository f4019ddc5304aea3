"""End-to-end tests for the batch job, its CSV report and the CLI."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    make_referral_log,
    make_user_log,
    make_source_tables,
    make_referral,
    create_tables,
    write_csv_tables,
    write_tables,
)
from tests.stages import count_input_rows
from vouchline.cli import main
from vouchline.expected import load_expected_sql
from vouchline.operators.profiling import profile_table
from vouchline.plans.batch import run_batch
from vouchline.plans.maintenance.refresh import report_table
from vouchline.plans.validation.report import (
    build_report,
    control_totals,
    require_inputs,
)
from vouchline.schema import REPORT_COLUMNS
from vouchline.session import steady_splits
from vouchline.sources.csv_folder import load_csv_folder
from vouchline.sources.exports import Tables
from vouchline.sources.report_csv import read_report_csv, write_report_csv


def read_records(folder: Path) -> list[dict]:
    records = []
    for part_file in folder.glob("*.csv"):
        with open(part_file, encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_csv_batch_matches_reference_sql_on_parquet(spark, odd_dir, tmp_path):
    rows = make_edge_case_tables()
    output_dir = tmp_path / "new" / "output"
    summary = run_batch(
        spark, write_csv_tables(tmp_path / "input", **rows), str(output_dir)
    )

    assert_matches_sql(
        read_report_csv(spark, str(output_dir)),
        odd_dir,
        load_expected_sql("validate_referrals"),
    )
    assert_matches_sql(summary.cleaning, odd_dir, load_expected_sql("clean_all_tables"))
    assert_matches_sql(
        summary.profiles, odd_dir, load_expected_sql("profile_all_tables")
    )
    assert_matches_sql(summary.totals, odd_dir, load_expected_sql("validation_summary"))
    row_counts = {
        file["table_name"]: int(file["row_count"])
        for file in read_records(output_dir / "summary/files")
    }
    assert row_counts == {name: len(table) for name, table in rows.items()}
    report_rows = [
        [text or None for text in record.values()]
        for record in read_records(output_dir / "report")
    ]
    assert_same_rows(
        report_rows, run_sql(odd_dir, load_expected_sql("export_report_csv"))[1]
    )


def test_bad_input_fails_before_any_output_is_written(spark, tmp_path):
    input_dir = write_csv_tables(tmp_path / "input", user_referrals=[])
    with pytest.raises(ValueError, match="no usable rows"):
        run_batch(spark, input_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_input_validation_short_circuits_on_first_usable_referral(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 20_000})

    def count_scanned_rows(name: str, referrals: list[dict]) -> int:
        input_dir = write_csv_tables(tmp_path / name, user_referrals=referrals)
        with steady_splits(spark):
            tables = Tables(
                spark, load_csv_folder(spark, input_dir, in_place=True).tables
            )
            return count_input_rows(spark, lambda: require_inputs(tables))

    usable_row = make_referral(referee_name="vel\noru")
    unusable_rows = [make_referral(None), make_referral(referral_at="soon")] * 500
    assert count_scanned_rows("first", [usable_row] * 2000) < 1000
    assert count_scanned_rows("last", [*unusable_rows, usable_row]) > len(unusable_rows)
    with pytest.raises(ValueError, match="no usable rows"):
        count_scanned_rows("none", unusable_rows)


def test_manifest_includes_unexpected_files_and_failed_profiles(
    spark, tmp_path, monkeypatch
):
    def profile_or_fail(table, name, **options):
        """Simulate a profiling failure for one table."""
        return (
            table.select("no such column")
            if name == "fragile"
            else profile_table(table, name, **options)
        )

    monkeypatch.setattr(
        "vouchline.plans.profiling.profiles.profile_table", profile_or_fail
    )
    input_dir = write_csv_tables(
        tmp_path / "input", user_referrals=[make_referral()] * 2
    )
    unexpected_files = {
        "_x [1]": "_copies\n1\n1\n2",
        "notes": "id,note,Note\n1",
        "template": "a,b\n",
        "blank": "",
    }
    for name, content in (unexpected_files | {"fragile": "a\n1"}).items():
        Path(input_dir, f"{name}.csv").write_text(content)
    manifest_df = run_batch(spark, input_dir, str(tmp_path / "output")).manifest
    assert_same_rows(
        manifest_df.drop("reason"),
        [
            ("user_referrals", "profiled", 11, 2, 1, 11),
            ("_x [1]", "profiled", 1, 3, 2, 1),
            ("notes", "bad_header", 3, 1, None, 0),
            ("template", "empty", 2, 0, 0, 0),
            ("blank", "unreadable", None, None, None, 0),
            ("fragile", "profile_failed", 1, 1, 1, 0),
        ],
    )
    manifest_rows = read_records(tmp_path / "output/summary/manifest")
    assert len(manifest_rows) == 6 and all(
        bool(row["reason"]) != (row["outcome"] == "profiled") for row in manifest_rows
    )
    assert len(read_records(tmp_path / "output/report")) == 1


@pytest.mark.parametrize(
    ("flags", "failing", "read_again"),
    [
        (["true", "true", None], None, set()),
        (["true", "no"], "user_referrals", {"user_referrals", "user_referral_logs"}),
    ],
    ids=["profiled", "no top value and no profile"],
)
def test_totals_rescan_tables_only_when_profile_stats_are_missing(
    spark, tmp_path, monkeypatch, flags, failing, read_again
):
    def profile_or_fail(table, name, **options):
        """Simulate a profiling failure for the table named by `failing`."""
        return (
            table.select("no such column")
            if name == failing
            else profile_table(table, name, **options)
        )

    def spy_control_totals(*args):
        totals_df = control_totals(*args)
        scanned_tables.append(
            {Path(file).parent.stem for file in totals_df.inputFiles()}
        )
        return totals_df

    scanned_tables = []
    monkeypatch.setattr(
        "vouchline.plans.profiling.profiles.profile_table", profile_or_fail
    )
    monkeypatch.setattr("vouchline.plans.batch.control_totals", spy_control_totals)
    rows = make_source_tables(
        user_referrals=[
            make_referral(),
            make_referral(),
            make_referral(referee_name=None),
            make_referral("r2"),
            make_referral(None),
        ],
        user_referral_logs=[
            make_referral_log(None, id=i, is_reward_granted=flag)
            for i, flag in enumerate(flags)
        ]
        * 2,
    )
    summary = run_batch(
        spark, write_csv_tables(tmp_path / "input", **rows), str(tmp_path / "output")
    )
    assert_matches_sql(
        summary.totals,
        write_tables(tmp_path / "data", **rows),
        load_expected_sql("validation_summary"),
    )
    assert scanned_tables == [read_again]


def test_cleaned_table_is_scanned_once_each_for_profile_and_report(spark, tmp_path):
    user_logs = [make_user_log(id=i) for i in range(2000)]
    input_dir = write_csv_tables(
        tmp_path / "input", user_referrals=[make_referral()], user_logs=user_logs
    )
    file_scans = 2
    rows_read = count_input_rows(
        spark, lambda: run_batch(spark, input_dir, str(tmp_path / "output"))
    )
    assert rows_read // len(user_logs) == file_scans + 2


def test_report_round_trips_timestamps_in_years_0_and_10000(spark, tmp_path):
    rows = make_source_tables(
        user_referrals=[make_referral(referral_at="0001-01-01T00:00:00+07:00")],
        user_logs=[
            make_user_log(membership_expired_date="9999-12-31T23:59:59.123456-07:00")
        ],
    )
    assert write_report_csv(
        build_report(create_tables(spark, **rows)), str(tmp_path)
    ) == {True: 0, False: 1}
    report_df = read_report_csv(spark, str(tmp_path))
    timestamps_df = report_df.selectExpr(
        "string(referral_at)", "string(referrer_membership_expired)"
    )
    assert_same_rows(
        timestamps_df, [("0000-12-31 17:00:00", "+10000-01-01 06:59:59.123456")]
    )


def test_single_file_report_overwrites_only_previous_report(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_report_csv(
        build_report(create_tables(spark, **make_source_tables())), str(tmp_path)
    )
    rows = make_source_tables(
        user_referrals=[
            make_referral(
                ' r "2",\n', referral_at="2025-03-09T02:30:00.5Z", referee_id=None
            )
        ],
        user_logs=[make_user_log(membership_expired_date="2026-01-01T10:00:00+07:00")],
    )
    write_report_csv(
        build_report(create_tables(spark, **rows)), str(tmp_path), single_file=True
    )
    assert [path.name for path in (tmp_path / "report").glob("*.csv")] == ["report.csv"]
    assert (tmp_path / "report/report.csv").read_text() == (
        ",".join(REPORT_COLUMNS)
        + '\n" r ""2"",\n",u1,,2025-03-09 02:30:00.500000+00:00,Berhasil,'
        "t1,PAID,NEW,14,False,2026-01-01 03:00:00,False,Online,False\n"
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_cli_runs_batch_and_overwrites_report(spark, tmp_path, capsys):
    rows = make_source_tables(club_targets=[{"club": "NORTH", "target": 5}])
    command = [
        "run",
        write_csv_tables(tmp_path / "input", **rows),
        str(tmp_path / "output"),
    ]
    for options, expected_valid in (
        ([], "True"),
        (["--as-of", "2026-06-02", "--single-file"], "False"),
    ):
        main(command + options)
        report_rows = read_records(tmp_path / "output/report")
        assert [record["is_business_logic_valid"] for record in report_rows] == [
            expected_valid
        ]
    stdout = capsys.readouterr().out
    assert "club_targets" in stdout and "100.0000%" in stdout


def test_cli_lists_and_runs_single_jobs(spark, tmp_path, capsys):
    main(["list"])
    assert "referral_bursts" in capsys.readouterr().out
    data_dir = write_tables(
        tmp_path / "data", user_referrals=[make_referral("r1"), make_referral("r2")]
    )
    main(
        [
            "job",
            "referral_bursts",
            data_dir,
            "--size",
            "2",
            "--save",
            str(tmp_path / "bursts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "bursts")).count() == 2


def test_cli_stores_and_refreshes_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **make_source_tables(user_referral_logs=[])
    )
    command = ["refresh", data_dir, str(tmp_path)]
    stored_report = report_table(spark, str(tmp_path))
    main(command)
    assert_same_rows(
        stored_report.read().select("is_business_logic_valid", "change_kind"),
        [(False, "unchanged")],
    )

    write_tables(tmp_path / "data", user_referral_logs=[make_referral_log()])
    main(
        [
            *command,
            "--arrivals",
            write_tables(
                tmp_path / "arrivals", user_referral_logs=[make_referral_log()]
            ),
        ]
    )
    assert_same_rows(
        stored_report.read().select("is_business_logic_valid", "change_kind"),
        [(True, "changed")],
    )


def test_cli_reports_missing_input_directory(spark, tmp_path):
    missing_dir = str(tmp_path / "nowhere")
    for command in (
        ["run", missing_dir],
        ["job", "clean_referrals"],
        ["job", "stream_lead_status"],
    ):
        with pytest.raises(SystemExit, match="does not exist"):
            main([*command, missing_dir])
