"""Test the upload jobs against a pure Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables
from tests.plain_csv import parse, read_value
from tests.rows import make_referral, write_csv_tables, write_tables
from vouchline import jobs
from vouchline.expected import load_expected_sql
from vouchline.plans.batch import run_batch
from vouchline.plans.uploads.deliveries import (
    read_cleaned_table,
    read_loaded_table,
    store_loaded,
)
from vouchline.schema import (
    COLUMN_KINDS,
    COMPLETE_ROW_TABLES,
    CRITICAL_REFERRAL_COLUMNS,
    RAW_COLUMNS,
    ColumnKind,
)
from vouchline.session import run_concurrently
from vouchline.sources.report_csv import read_report_csv
from vouchline.sources.uploads import read_uploads

COLUMNS = list(RAW_COLUMNS["user_referrals"])
HEADER = ",".join(COLUMNS)
RECORD = ",".join(str(value) for value in make_referral().values())

# Synthetic files, most of them deliberately malformed.
EDGE_CASE_FILES = {
    "loose.csv": "a\n1",
    "a/user_referrals.csv": f"\ufeff\r\n{HEADER.upper()}\r\n\r\nshort\r\n{RECORD}\r\n{RECORD}",
    "a/notes.csv": 'Club Name, ID,is_deleted\n"x,\n""y"""z,02,TRUE\nq"r\n,,\nq"r,\n',
    "a/old/notes.csv": "a\n1",
    "b/user_referrals.csv": f'{HEADER}\n{RECORD}\n"cut off',
    "b/notes.csv": "a,b\n1,2,\n",
    "c/user_referrals.csv": f"{HEADER},Referral ID\n{RECORD},r2",
    "d/user_referrals.csv": f"{HEADER}\nnot a time,r1",
    "d/.csv": '""\n""\n \n',
    "e/user_referrals.CSV": f"{HEADER}\n{RECORD}",
    "f/user_referrals.csv": "\ufeff\n\n",
    "f/sizes.csv": f"n,x,e,b\n+1,{2**63},1e3,TRUE\n-{2**63},1,1.5E-2,false\nNA,,,\n",
    "half broken/paid_transactions.csv": "transaction_id,transaction_at\nt1,2025-03-01\nt2,soon",
    "wholly broken/paid_transactions.csv": "transaction_id,transaction_at\nt1,",
    "g/long.csv": 'a,b\n"' + 'x""\n' * 30_000 + '",' + "y\r" * 30_000 + "\n",
}


@dataclass
class UploadedFile:
    path: str
    delivery: str | None
    table: str | None
    lines: list | None

    @property
    def names(self) -> list[str]:
        return [name.strip().lower().replace(" ", "_") for name in self.lines[0]]

    @property
    def bindable(self) -> bool:
        return bool(self.lines) and len(set(self.names)) == len(self.names)

    @property
    def typed(self) -> list[tuple]:
        return [tuple(map(read_value, self.names, record)) for record in self.lines[1:]]


def read_files(uploads: list[dict]) -> list[UploadedFile]:
    files = []
    for upload in uploads:
        path = upload["file_path"]
        parts = path.split("/")
        table = parts[1][:-4] if len(parts) == 2 and path.endswith(".csv") else None
        lines = None if table is None else parse(upload["content"])
        files.append(
            UploadedFile(path, parts[0] if len(parts) > 1 else None, table, lines)
        )
    return files


def accepted_referrals(files: list[UploadedFile]) -> list[tuple]:
    accepted = []
    for file in files:
        if file.table == "user_referrals" and file.bindable:
            for record_number, values in enumerate(file.typed, 1):
                row = dict(zip(file.names, values))
                if all(row.get(name) is not None for name in CRITICAL_REFERRAL_COLUMNS):
                    accepted.append((file.path, record_number, *map(row.get, COLUMNS)))
    return accepted


@pytest.fixture(scope="module")
def uploads(sample_dir) -> list[dict]:
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "1",
        " ",
        "\\",
        "null",
        "\ufeff",
    ]
    fuzz_files = {
        f"noise{index}/noise.csv": rng.choice(["", "id,b,c,d\n"])
        + "".join(rng.choices(tokens, k=rng.randrange(16)))
        for index in range(1500)
    }
    synthetic_uploads = [
        {"file_path": path, "uploaded_at": datetime(2025, 12, 9), "content": content}
        for path, content in (EDGE_CASE_FILES | fuzz_files).items()
    ]
    return (
        pq.read_table(f"{sample_dir}/csv_uploads.parquet").to_pylist()
        + synthetic_uploads
    )


@pytest.fixture(scope="module")
def uploads_dir(uploads, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("uploads"), csv_uploads=uploads)


@pytest.fixture(scope="module")
def files(uploads) -> list[UploadedFile]:
    return read_files(uploads)


def test_reports_load_status_for_every_file(spark, uploads_dir, files, tmp_path):
    def get_expected_status(file: UploadedFile) -> tuple:
        if file.lines:
            return "loaded", len(file.lines) - 1, len(file.names)
        return "ignored" if file.table is None else "failed", None, None

    manifest_df = jobs.load_csv_folders(spark, uploads_dir, str(tmp_path))
    assert_same_rows(
        manifest_df,
        [(f.path, f.delivery, f.table, *get_expected_status(f)) for f in files],
    )

    stored_df = spark.read.parquet(str(tmp_path / "delivered_files"))
    failure_reasons = dict(stored_df.select("file_path", "failure").collect())
    assert failure_reasons["b/user_referrals.csv"] == "unclosed quote"
    assert failure_reasons["b/notes.csv"] == "a record has more fields than the header"
    assert failure_reasons["f/user_referrals.csv"] == "no header"

    notes_df = read_loaded_table(spark, str(tmp_path), "a", "notes")
    assert notes_df.columns == ["club_name", "id", "is_deleted"]
    assert_same_rows(
        notes_df,
        [
            ('x,\n"y"z', "02", "TRUE"),
            ('q"r', None, None),
            ("", "", ""),
            ('q"r', "", None),
        ],
    )
    with pytest.raises(KeyError):
        read_loaded_table(spark, str(tmp_path), "b", "notes")


def test_read_loaded_table_prunes_other_partitions(
    spark, uploads_dir, tmp_path, settings
):
    jobs.load_csv_folders(spark, uploads_dir, str(tmp_path))
    filters = [("delivery", "=", "a"), ("table_name", "=", "notes")]
    other_files = [
        p
        for p in tmp_path.glob("loaded_records/*/*.parquet")
        if not pq.read_table(p, filters=filters)
    ]
    for path in other_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet any more")
    settings({"spark.sql.shuffle.partitions": 3})
    assert (
        other_files
        and read_loaded_table(spark, str(tmp_path), "a", "notes").count() == 4
    )


def test_read_loaded_table_raises_when_no_files_were_loaded(
    spark, uploads_dir, tmp_path
):
    assert store_loaded(
        read_uploads(spark, uploads_dir).limit(0), str(tmp_path)
    ).isEmpty()
    with pytest.raises(KeyError):
        read_loaded_table(spark, str(tmp_path), "a", "notes")


def test_headers_are_normalised(spark, uploads_dir, files):
    expected = [
        (file.path, position, raw_name, name, file.names.count(name) > 1)
        for file in files
        if file.lines
        for position, (raw_name, name) in enumerate(zip(file.lines[0], file.names), 1)
    ]
    assert_same_rows(jobs.normalize_csv_headers(spark, uploads_dir), expected)


def test_types_are_inferred_from_all_values(spark, uploads_dir, files):
    type_checks = {
        "bigint": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": lambda text: re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
        ),
        "boolean": lambda text: text.lower() in ("true", "false"),
        "string": lambda text: True,
    }
    paths = defaultdict(set)
    values_by_column = defaultdict(list)
    for file in files:
        for index, name in enumerate(file.names if file.lines else ()):
            paths[file.table, name].add(file.path)
            values_by_column[file.table, name] += [
                read_value("", record[index]) for record in file.lines[1:]
            ]
    expected = []
    for column, values in values_by_column.items():
        non_null = [text for text in values if text is not None]
        inferred = (
            next(name for name in type_checks if all(map(type_checks[name], non_null)))
            if non_null
            else None
        )
        expected.append(
            (*column, len(paths[column]), len(non_null), values.count(None), inferred)
        )
    assert_same_rows(jobs.infer_csv_types(spark, uploads_dir), expected)


def test_deliveries_are_checked_for_readiness(spark, uploads_dir, files):
    def check_readiness(file: UploadedFile | None) -> tuple:
        if file is None or not file.lines:
            return "unreadable" if file else "absent", None
        missing_columns = ",".join(sorted(set(COLUMNS) - set(file.names)))
        if missing_columns or not file.bindable:
            return "bad_header", missing_columns
        return "ready" if accepted_referrals([file]) else "empty", missing_columns

    deliveries = defaultdict(dict)
    for file in files:
        deliveries[file.delivery][file.table] = file
    del deliveries[None]
    expected = []
    for delivery, tables in deliveries.items():
        loaded_tables = {name for name, file in tables.items() if file.lines}
        missing_tables = ",".join(
            sorted(RAW_COLUMNS.keys() - loaded_tables - {"user_referrals"})
        )
        expected.append(
            (delivery, *check_readiness(tables.get("user_referrals")), missing_tables)
        )
    assert_same_rows(jobs.check_required_inputs(spark, uploads_dir), expected)


def test_referral_ingestion_is_idempotent(spark, uploads_dir, files, tmp_path):
    for _ in range(2):
        ingested_df = jobs.ingest_uploaded_referrals(spark, uploads_dir, str(tmp_path))
    assert_same_rows(ingested_df, accepted_referrals(files))
    outcomes = {
        row[0]: row[1:]
        for row in spark.read.parquet(f"{tmp_path}/ingested_files").collect()
    }
    assert outcomes["a/user_referrals.csv"] == (None, 3, 1)
    assert outcomes["c/user_referrals.csv"] == ("names collide", None, None)


def usable(file: UploadedFile, row: tuple) -> bool:
    if file.table == "user_referrals":
        return all(
            (name, None) not in zip(file.names, row)
            for name in CRITICAL_REFERRAL_COLUMNS
        )
    return (
        None not in row if file.table in COMPLETE_ROW_TABLES else set(row[:2]) != {None}
    )


def test_each_file_is_cleaned_independently(spark, uploads_dir, files, tmp_path):
    expected = []
    for file in (file for file in files if file.bindable):
        row_count, distinct_rows = len(file.typed), set(file.typed)
        valid_rows = [row for row in distinct_rows if usable(file, row)]
        counts = (
            row_count,
            row_count - len(distinct_rows),
            len(distinct_rows) - len(valid_rows),
            len(valid_rows),
        )
        expected.append(
            (file.path, file.table, *counts, sum(row.count(None) for row in valid_rows))
        )
    assert_same_rows(
        jobs.clean_uploaded_files(spark, uploads_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        read_cleaned_table(spark, str(tmp_path), "a", "notes"),
        [('x,\n"y"z', 2, True), ('q"r', None, False)],
    )


def test_each_delivered_column_is_profiled(spark, uploads_dir, files):
    def format_value(value: object) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return str(value).lower() if isinstance(value, bool) else str(value)

    def profile_column(values: tuple) -> tuple:
        counts = Counter(format_value(value) for value in values if value is not None)
        nulls, distinct = (
            (count, float(round(Fraction(100 * count, len(values) or 1), 4)))
            for count in (values.count(None), len(counts))
        )
        has_mode = 0 < len(counts) < len(values)
        mode = (
            min(counts.items(), key=lambda item: (-item[1], item[0]))
            if has_mode
            else (None, None)
        )
        numbers = [float(value) for value in values if isinstance(value, int)]
        return (
            len(values),
            *nulls,
            *distinct,
            *mode,
            min(numbers, default=None),
            max(numbers, default=None),
        )

    expected = []
    for file in (file for file in files if file.bindable):
        rows = set(file.typed)
        row_counts = len(file.typed), sum(not usable(file, row) for row in rows)
        for index, name in enumerate(file.names):
            kind, values = COLUMN_KINDS.get(name, ColumnKind.TEXT).value, tuple(
                row[index] for row in rows
            )
            expected.append(
                (
                    file.delivery,
                    file.table,
                    name,
                    kind,
                    *profile_column(values),
                    *row_counts,
                )
            )
    profiles_df = jobs.profile_each_delivery(spark, uploads_dir)
    assert_same_rows(profiles_df, expected)
    malformed_df = profiles_df.filter(
        "delivery LIKE '% broken' AND column_name = 'transaction_at'"
    )
    assert_same_rows(
        malformed_df.select("null_pct", "rows_in", "dropped_rows"),
        [(50.0, 2, 1), (100.0, 1, 1)],
    )


def test_per_delivery_validation_matches_standalone_batch_run(spark, tmp_path):
    deliveries = {
        "north": make_edge_case_tables(seed=1),
        "null": make_edge_case_tables(seed=2),
    }
    malformed_deliveries = {
        "cut off": ("paid_transactions", 'transaction_id\n"t1'),
        "short lookup": ("user_logs", "user_id,is_deleted\nu1,false"),
        "colliding lookup": ("lead_log", "id,ID"),
        "colliding stray": ("notes", "id,ID"),
        "short referrals": (
            "user_referrals",
            f"{HEADER}\n{RECORD}".replace("referee_name", "name"),
        ),
        "no usable referral": ("user_referrals", f"{HEADER}\nnot a time,r1"),
        "no referrals": ("user_referrals", ""),
    }
    for delivery, tables in deliveries.items():
        write_csv_tables(tmp_path / delivery, **tables)
    for delivery, (table, content) in malformed_deliveries.items():
        write_csv_tables(tmp_path / delivery, user_referrals=[make_referral("a/b")])
        (tmp_path / delivery / f"{table}.csv").write_text(content)
    uploads = [
        {
            "file_path": str(path.relative_to(tmp_path)),
            "content": path.read_bytes().decode(),
        }
        for path in tmp_path.glob("*/*.csv")
    ]
    results = jobs.validate_each_delivery(
        spark, write_tables(tmp_path, csv_uploads=uploads)
    ).collect()

    def assert_matches_batch_run(delivery: str) -> None:
        actual = [row for row in results if row.delivery == delivery]
        output_dir = str(tmp_path / delivery / "output")
        try:
            run_batch(spark, str(tmp_path / delivery), output_dir)
        except ValueError as error:
            (row,) = actual
            assert str(error).startswith(row.refusal) and set(row[1:-1]) == {None}
        else:
            assert_same_rows(
                actual,
                [
                    (delivery, *row, None)
                    for row in read_report_csv(spark, output_dir).collect()
                ],
            )

    run_concurrently(
        spark, assert_matches_batch_run, [*deliveries, *malformed_deliveries]
    )
    assert sum(row.refusal is not None for row in results) == 5


def test_read_loaded_table_handles_duplicate_column_names(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        csv_uploads=[{"file_path": "a/notes.csv", "content": "id,note,Note\n1,x,y"}],
    )
    jobs.load_csv_folders(spark, data_dir, str(tmp_path / "output"))
    notes_df = read_loaded_table(spark, str(tmp_path / "output"), "a", "notes")
    assert notes_df.first().asDict() == {"id": "1", "note": "x", "note (3)": "y"}


def test_upsert_keeps_latest_record_per_referral(spark, sample_dir):
    def get_latest(rows: list[tuple]) -> dict[str, tuple]:
        def sort_key(row: tuple) -> list:
            return [
                (value is not None, value)
                for value in (row[COLUMNS.index("updated_at")], *row)
            ]

        return {row[1]: row for row in sorted(rows, key=sort_key)}

    _, exported = run_sql(sample_dir, load_expected_sql("clean_referrals"))
    files = read_files(pq.read_table(f"{sample_dir}/csv_uploads.parquet").to_pylist())
    before = get_latest(exported)
    after = get_latest(exported + [row[2:] for row in accepted_referrals(files)])
    expected = [
        (
            *row,
            (
                "inserted"
                if key not in before
                else "unchanged" if row == before[key] else "updated"
            ),
        )
        for key, row in after.items()
    ]
    assert {row[-1] for row in expected} == {"inserted", "unchanged", "updated"}
    assert_same_rows(jobs.upsert_referrals(spark, sample_dir), expected)
