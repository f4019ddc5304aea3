"""Tests for loading CSV folders. The files are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.plain_csv import parse
from tests.rows import create_df
from tests.stages import count_input_rows
from vouchline.functions.coercion import read_text
from vouchline.operators.frames import union_tables
from vouchline.session import steady_splits
from vouchline.sources.csv_folder import SkippedTable, load_csv_folder
from vouchline.sources.csv_lines import read_records
from vouchline.sources.report_csv import write_csv
from vouchline.sources.storage import Storage
from vouchline.sources.uploads import explode_records, field_named, parse_uploads


def write_and_load_csv(spark, folder: Path, files: dict[str, str | bytes]):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return load_csv_folder(spark, str(folder))


def generate_edge_case_rows(fragments: list[str]) -> list[tuple]:
    rng = random.Random(5)
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for _ in range(3)
        )
        for _ in range(2000)
    ]


SINGLE_LINE_FRAGMENTS = ['"', '""', ",", " ", "\t", "\\", "#", "a", "é", "🏋", "'"]
LINE_BREAKS = ["\n", "\r\n", "\r"]


def test_rejects_invalid_paths(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("a\n")
    with pytest.raises(FileNotFoundError):
        load_csv_folder(spark, str(tmp_path / "nowhere"))
    with pytest.raises(NotADirectoryError):
        load_csv_folder(spark, str(tmp_path / "plain.txt"))
    assert load_csv_folder(spark, str(tmp_path)).tables == {}


def test_unreadable_files_are_reported_and_skipped(spark, tmp_path, caplog):
    loaded = write_and_load_csv(
        spark,
        tmp_path / "exports [may] 100%",
        {
            "short.csv": "a,b\n1\n2,x\n",
            "header only.csv": "a,b",
            "stray.csv": 'a,b\n5" pipe,"x\n,,,""\ny"\n',
            "long.csv": "a,b\n1,2\n1,2,\n",
            "long_multiline.csv": 'a,b\n"1\n",2,3\n',
            "cut.csv": 'a,b\n1,"x"\n2,"y\nz',
            "blank.csv": "",
            "latin.csv": "a\ncafé\n".encode("latin-1"),
            "upper.CSV": "a\n1\n",
            "old/nested.csv": "a\n1\n",
        },
    )
    extra_fields_error = "a record has more fields than the header"
    assert_same_rows(
        loaded.files.drop("file_path"),
        [
            ("short", 2, 2, None),
            ("header only", 0, 2, None),
            ("stray", 1, 2, None),
            ("long", None, None, extra_fields_error),
            ("long_multiline", None, None, extra_fields_error),
            ("cut", None, None, "unclosed quote"),
            ("blank", None, None, "no header"),
            ("latin", None, None, "not UTF-8"),
        ],
    )
    assert list(loaded.tables) == ["header only", "short", "stray"]
    assert_same_rows(loaded.tables["short"], [(1, None), (2, "x")])
    assert_same_rows(loaded.tables["stray"], [('5" pipe', 'x\n,,,"\ny')])
    assert "cut.csv: unclosed quote" in caplog.text


def test_part_files_are_unioned_by_column_name(spark, tmp_path):
    loaded = write_and_load_csv(
        spark,
        tmp_path,
        {
            "user_referral_statuses.csv/1.csv": "id,description\n-1,007\n",
            "user_referral_statuses.csv/2.csv": '\ufeff" Description ",ID\r\n\r\nb,2.0\r\n',
            "user_referral_statuses.csv/3.csv": 'id,description\n3,"cut',
            "user_referral_statuses.csv/4 long.csv": "id,description\n4,a,b\n",
            "user_referral_statuses.csv/_SUCCESS": "",
        },
    )
    statuses_df = loaded.tables["user_referral_statuses"]
    assert statuses_df.dtypes == [("id", "bigint"), ("description", "string")]
    assert_same_rows(statuses_df, [(-1, "007"), (2, "b")])


def test_infers_schema_of_undeclared_tables(spark, tmp_path):
    text = "target,bonus.rate,open,remark,reward_value\n+3,1,TRUE,,1.5\nNA,2.5e1,false,null,-2\n"
    targets_df = write_and_load_csv(spark, tmp_path, {"targets.csv": text}).tables[
        "targets"
    ]
    assert [dtype for _, dtype in targets_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_same_rows(
        targets_df, [(3, 1.0, True, None, "1.5"), (None, 25.0, False, None, "-2")]
    )


def test_skips_inference_scan_for_columns_starting_with_text(spark, tmp_path):
    (tmp_path / "clubs.csv").write_text("club,zone\n7,\n" + "north,east\n" * 20_000)
    assert (
        count_input_rows(
            spark, lambda: load_csv_folder(spark, str(tmp_path), in_place=True)
        )
        // 20_000
        == 1
    )


def test_schema_inference_includes_last_row(spark, tmp_path):
    text = (
        "word,whole,rate,code,late,never\n"
        + "x,1,1,1,,NA\n" * 5000
        + "2,2,2.5,two,true,\n"
    )
    tables = write_and_load_csv(
        spark, tmp_path, {"targets.csv": text, "template.csv": "a,b\n"}
    ).tables
    dtypes = [dtype for _, dtype in tables["targets"].dtypes]
    assert dtypes == ["string", "bigint", "double", "string", "boolean", "string"]
    assert_same_rows(
        tables["targets"],
        [("x", 1, 1.0, "1", None, None)] * 5000 + [("2", 2, 2.5, "two", True, None)],
    )
    assert tables["template"].dtypes == [("a", "string"), ("b", "string")]


def test_blank_headers_are_named_by_position(spark, tmp_path):
    notes_df = write_and_load_csv(
        spark, tmp_path, {"notes.csv": ",note, \n0,a,\n"}
    ).tables["notes"]
    assert notes_df.columns == ["unnamed_0", "note", "unnamed_2"]


def test_duplicate_column_names_raise_only_for_declared_tables(spark, tmp_path):
    loaded = write_and_load_csv(spark, tmp_path, {"notes.csv": "id, ID\n1,2\n"})
    assert loaded.skipped == {"notes": SkippedTable("column names collide: id", 2, 1)}
    with pytest.raises(ValueError, match="collide: id"):
        write_and_load_csv(spark, tmp_path, {"lead_log.csv": "id, ID\n1,2\n"})


@pytest.mark.parametrize("split_bytes", [100_000, 128 << 20])
def test_folder_loader_matches_upload_parser(spark, tmp_path, settings, split_bytes):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    body = '"Ber"hasil,NEW\r\nbare\rreturn,x\n \n\r\n"",\\\n'
    contents = {
        "one_line.csv": f"a,b\n{body * 4000}",
        "line_breaks.csv": "\ufeffa,b\r\n" + f'{body}"two\r\nlines",y\n' * 4000,
        "last_return.csv": "a,b\r\nx,y\r",
        "late_header.csv": "\r\n" * 600_000 + f"a,b\n{body}",
        "_x.csv": f"a,b\n{body}",
    }
    tables = write_and_load_csv(spark, tmp_path, contents).tables
    uploads_df = create_df(
        spark,
        [(f"d/{name}", text) for name, text in contents.items()],
        "file_path string, content string",
    )
    expected_df = explode_records(parse_uploads(uploads_df)).select(
        "table_name", *map(read_text, map(field_named, "ab"))
    )
    assert len(tables) == len(contents)
    assert_same_rows(union_tables(tables), expected_df)


@pytest.mark.parametrize("name", ["_x", ".é [1], 100%"])
def test_hidden_file_is_read_in_splits_without_copying(
    spark, tmp_path, settings, monkeypatch, name
):
    settings({"spark.sql.files.maxPartitionBytes": 10_000})
    observed_reads = []

    def spy_read_records(session, path, **options):
        records_df = read_records(session, path, **options)
        fs, hadoop_path = Storage(session).locate(path)
        observed_reads.append(
            (
                fs.resolvePath(hadoop_path).toUri().getPath(),
                records_df.select("split").distinct().count() > 1,
            )
        )
        return records_df

    monkeypatch.setattr("vouchline.sources.csv_folder.read_records", spy_read_records)
    rows = [(i, f"é{i}") for i in range(3000)]
    loaded = write_and_load_csv(
        spark,
        tmp_path,
        {f"{name}.csv": "a,b\n" + "".join(f"{a},{b}\n" for a, b in rows)},
    )
    assert_same_rows(loaded.tables[name], rows)
    assert observed_reads == [(str(tmp_path / f"{name}.csv"), True)]


def test_fuzzed_part_files_match_reference_parser(spark, tmp_path):
    rng = random.Random(8)
    fragments = [*SINGLE_LINE_FRAGMENTS, *LINE_BREAKS]
    part_files = {
        f"noise.csv/{i}.csv": rng.choice(["a,b,c\n", "\ufeffa,b,c\r\n"])
        + "".join(rng.choices(fragments, k=rng.randrange(14)))
        for i in range(2000)
    }
    loaded = write_and_load_csv(
        spark, tmp_path, part_files | {"noise.csv/blank lines.csv": "\n\r\n"}
    )
    parsed_files = [records for records in map(parse, part_files.values()) if records]
    expected = [
        [field or None for field in record]
        for records in parsed_files
        for record in records[1:]
    ]
    assert_same_rows(loaded.tables["noise"], expected)
    assert tuple(loaded.files.agg(F.count("*"), F.count("row_count")).first()) == (
        2001,
        len(parsed_files),
    )


def test_large_multiline_file_is_split_across_partitions(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    multiline_value = '"x",\n' * 100 + "no quotes\n" * 250
    valid_csv = (
        "\n" * 1500
        + "a,b\n"
        + ('1,"' + multiline_value.replace('"', '""') + '"\n' + '2,3"\n' * 400) * 3
    )
    loaded = write_and_load_csv(
        spark, tmp_path, {"whole.csv": valid_csv, "cut.csv": valid_csv + '4,"\nno end'}
    )
    assert_same_rows(
        loaded.files.select("table_name", "row_count", "failure"),
        [("whole", 1203, None), ("cut", None, "unclosed quote")],
    )
    assert_same_rows(
        loaded.tables["whole"], [(1, multiline_value)] * 3 + [(2, '3"')] * 1200
    )
    assert loaded.tables["whole"].select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    "pieces",
    [SINGLE_LINE_FRAGMENTS, SINGLE_LINE_FRAGMENTS + LINE_BREAKS],
    ids=["one line", "multiline"],
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, pieces):
    rows = generate_edge_case_rows(pieces)
    write_csv(
        create_df(spark, rows, "a string, b string, c string"),
        str(tmp_path / "ours.csv"),
    )
    files = {}
    for name, line_terminator in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [("a", "b", "c"), *rows]
        )
        files[name] = buffer.getvalue()
    tables = write_and_load_csv(spark, tmp_path, files).tables
    for name in ("ours", "unix", "windows"):
        assert_same_rows(tables[name], rows)


@pytest.mark.parametrize("split_bytes", [700, 128 << 20])
def test_preserves_records_across_split_and_batch_boundaries(
    spark, tmp_path, settings, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.files.maxPartitionNum": 4,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    rows = [
        *generate_edge_case_rows(SINGLE_LINE_FRAGMENTS + LINE_BREAKS),
        ("long\n" * 600, 'a,"\n' * 600, "end"),
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b", "c"), *rows])
    (tmp_path / "parts.csv").mkdir()
    (tmp_path / "parts.csv/plain.csv").write_bytes(buffer.getvalue().encode())
    (tmp_path / "parts.csv/packed.csv.gz").write_bytes(
        gzip.compress(buffer.getvalue().encode())
    )
    with steady_splits(spark):
        assert_same_rows(
            load_csv_folder(spark, str(tmp_path), in_place=True).tables["parts"],
            rows * 2,
        )


@pytest.mark.parametrize(
    "record", ["1,x\n", '1,"x\ny"\n'], ids=["one line", "multiline"]
)
def test_in_place_read_fails_if_input_splits_change(spark, tmp_path, settings, record):
    (tmp_path / "user_referral_statuses.csv").write_text(
        "id,description\n" + record * 1000
    )
    materialized_tables, in_place_tables = (
        load_csv_folder(spark, str(tmp_path), in_place=in_place).tables
        for in_place in (False, True)
    )
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    assert len(materialized_tables["user_referral_statuses"].collect()) == 1000
    with pytest.raises(PySparkException, match="split otherwise"):
        in_place_tables["user_referral_statuses"].collect()


@pytest.mark.parametrize(
    ("record", "passes"),
    [('1,"x"\n', 1), ('1,"x\ny"\n', 2)],
    ids=["one line", "multiline"],
)
def test_headers_counts_and_errors_need_no_extra_scan(spark, tmp_path, record, passes):
    text = "id,description\n" + record * 1000
    (tmp_path / "user_referral_statuses.csv").write_text(text)
    input_row_count = count_input_rows(
        spark, lambda: load_csv_folder(spark, str(tmp_path), in_place=True)
    )
    assert input_row_count // text.count("\n") == passes


@pytest.mark.parametrize("in_place", [False, True])
def test_uses_first_record_as_header_across_blank_lines_and_splits(
    spark, tmp_path, settings, in_place
):
    settings({"spark.sql.files.maxPartitionBytes": 100})
    contents = {
        "late": "\r\n" * 200 + "a,b\n\nx,\nx,\na,b\n",
        "broken": "\n" * 200 + '"a\n' + "z\n" * 100 + '",b\n,y\n',
        "only_return": "\n\r",
        "only_blank": "\n\r\n" * 100,
        "long_at_the_end": "a,b\n" + "x,y\n" * 100 + "x,y,z",
    }
    for name, text in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    with steady_splits(spark):
        loaded = load_csv_folder(spark, str(tmp_path), in_place=in_place)
        assert_same_rows(loaded.tables["late"], [("x", None), ("x", None), ("a", "b")])
        assert_same_rows(loaded.tables["broken"], [(None, "y")])
    assert loaded.tables["broken"].columns == ["a" + "\nz" * 100, "b"]
    assert loaded.tables["only_return"].columns == ["unnamed_0"]
    assert loaded.skipped == {
        "only_blank": SkippedTable("no header"),
        "long_at_the_end": SkippedTable("a record has more fields than the header"),
    }
