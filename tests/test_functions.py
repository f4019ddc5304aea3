"""Unit tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import zoneinfo
from datetime import datetime

from pyspark.sql import functions as F

from tests.rows import create_df
from vouchline.functions import coercion
from vouchline.functions.clock import (
    resolve_timezone,
    to_local_time,
    time_bucket_index,
    seconds_between,
)
from vouchline.functions.formatting import time_text
from vouchline.functions.numbers import percentage
from vouchline.functions.text import normalize_column_name, standard_name_of, title_case


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    input_df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_only_exact_null_markers_become_null(spark):
    unchanged_cases = {text: text for text in (" ", " null", "Null", "none", "0")}
    assert_maps(
        spark,
        coercion.read_text,
        dict.fromkeys(coercion.NULL_MARKERS) | unchanged_cases,
    )


def test_parses_timestamps_as_utc(spark):
    valid_cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.25Z": datetime(2025, 3, 9, 2, 30, 0, 250000),
        "2025-03-09T02:30:00.000001+07:00": datetime(2025, 3, 8, 19, 30, 0, 1),
        "2024-02-29T23:00:00-03:30": datetime(2024, 3, 1, 2, 30),
        "1969-12-31T23:59:59-00:30": datetime(1970, 1, 1, 0, 29, 59),
    }
    invalid_inputs = (
        *(None, "", "2025", "2025-3-9", " 2025-03-09", "2025-03-09\n", "2025-03-09Z"),
        *("2025-02-29", "0000-01-01", "2025-03-09T24:00:00", "2025-03-09T02:30:60"),
        *(
            "2025-03-09T02:30",
            "2025-03-09T02:30:00.1234567",
            "2025-03-09T02:30:00+0700",
        ),
        *(
            "2025-03-09T02:30:00+07:60",
            "2025-03-09t02:30:00z",
            "17/03/2025 14:05",
            "٢٠٢٥-03-09",
        ),
    )
    assert_maps(spark, coercion.read_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_only_true_literal_parses_as_true(spark):
    true_cases = dict.fromkeys(("true", "TRUE", "\tTrue\n", "\u00a0true\u3000"), True)
    false_cases = dict.fromkeys(
        ("false", "yes", "1", "T", "true!", "tr ue", "", None), False
    )
    assert_maps(spark, coercion.read_flag, true_cases | false_cases)


def test_parses_unsigned_integers(spark):
    valid_cases = {
        "2": 2,
        "02": 2,
        "2.00": 2,
        "0" * 30 + "7": 7,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid_inputs = ("2.5", "2.", "-2", "+2", " 2", "2e0", str(2**63), "٢", None)
    assert_maps(
        spark, coercion.read_whole_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_amount_from_first_digit_sequence(spark):
    valid_cases = {
        "14 days": 14,
        "1.5 months": 1,
        "-5 days": 5,
        "1,000": 1,
        "bonus\n021": 21,
    }
    invalid_inputs = ("free towel", "9" * 20, "1.#IND", None)
    assert_maps(
        spark, coercion.read_amount, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_title_case_capitalizes_after_any_uncased_character(spark):
    texts = (
        "VEL d'oru-zim 3rd",
        "9fa3c",
        "a_b\tc\nd",
        "ЖУВЭЛ éö",
        "abゾルcd",
        "a🏋b",
        "  x  ",
        "",
    )
    edge_cases = ("ǆa", "ßa", "ΟΔΟΣ ΟΣ", "ﬁx", "aİb", "e\u0301a", "ab " * 4000)
    assert_maps(
        spark,
        title_case,
        {text: text.title() for text in texts + edge_cases} | {None: None},
    )


def test_column_name_normalization_matches_in_python_and_spark(spark):
    cases = {
        " Referral  ID\t": "referral__id",
        "\u00a0DÉSK Note": "désk_note",
        "a\tb": "a\tb",
        " ": "",
    }
    assert {header: normalize_column_name(header) for header in cases} == cases
    assert_maps(spark, standard_name_of, cases)


def test_timestamp_formatting_ignores_session_timezone_dst_gap(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30): "2025-03-09 02:30:00.000000",
        datetime(1900, 1, 1, 0, 0, 0, 250000): "1900-01-01 00:00:00.250000",
        None: None,
    }
    assert_maps(spark, time_text, cases, "timestamp_ntz")


def test_local_time_conversion_requires_iana_timezone(spark):
    utc_timestamp = datetime(2024, 5, 31, 16, 30, tzinfo=zoneinfo.ZoneInfo("UTC"))
    valid_zones = (
        "Asia/Jakarta",
        "Asia/Makassar",
        "Australia/Adelaide",
        "UTC",
        "EST",
        "ROC",
        "Etc/GMT+7",
    )
    invalid_zones = (
        "asia/jakarta",
        "Asia/Velzor",
        "GMT+7",
        "+07:00",
        "PST",
        "Z",
        "SystemV/EST5",
        None,
    )
    cases = {
        zone: utc_timestamp.astimezone(zoneinfo.ZoneInfo(zone)).replace(tzinfo=None)
        for zone in valid_zones
    }
    local_time = to_local_time(
        F.expr("TIMESTAMP_NTZ '2024-05-31 16:30:00'"), resolve_timezone("value")
    )
    assert_maps(spark, lambda _: local_time, cases | dict.fromkeys(invalid_zones))


def test_elapsed_time_ignores_session_timezone(spark):
    start = F.expr("TIMESTAMP_NTZ '2025-03-09 01:30:00'")
    cases = {
        datetime(2025, 3, 9, 3, 30, 0, 500000): 7200.5,
        datetime(2025, 3, 9, 1, 29): -60,
    }
    assert_maps(spark, lambda end: seconds_between(start, end), cases, "timestamp_ntz")


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
        datetime(1970, 1, 1, 0, 59, 59, 999999): 0,
        datetime(1970, 1, 1, 1): 1,
    }
    assert_maps(
        spark,
        lambda timestamp: time_bucket_index(timestamp, 3600),
        cases,
        "timestamp_ntz",
    )


def test_percentages_round_half_to_even(spark):
    cases = {128: 0.7812, 3: 33.3333, 2_000_000: 0.0, 400_000: 0.0002, 0: 0.0}
    assert_maps(spark, lambda total: percentage(F.lit(1), total), cases, "bigint")
