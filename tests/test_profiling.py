from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import create_df
from vouchline.operators.profiling import preview, profile_table
from vouchline.plans.profiling.profiles import profile_tables, summarize_profiles


def test_top_value_requires_duplicate_or_null(spark):
    rows = [(1, "a", None, True), (2, "b", None, True), (3, None, None, False)]
    df = create_df(
        spark, rows, "unique int, `with null` string, blank string, flag boolean"
    )
    stat_columns = (
        "column_name",
        "null_count",
        "top_value",
        "top_value_freq",
        "min_value",
        "max_value",
    )
    assert_same_rows(
        profile_table(df).select(*stat_columns),
        [
            ("unique", 0, None, None, 1.0, 3.0),
            ("with null", 1, "a", 1, None, None),
            ("blank", 3, None, None, None, None),
            ("flag", 0, "true", 2, 0.0, 1.0),
        ],
    )


def test_top_value_breaks_ties_by_smallest_value_or_string(spark):
    df = create_df(spark, [(9,), (9,), (10,), (10,)], "size bigint")
    assert profile_table(df).select("table_name", "top_value").first() == (
        "unknown",
        "9",
    )
    assert profile_table(df, ties_as_text=True).first().top_value == "10"


def test_failed_table_is_logged_and_others_are_still_profiled(spark, caplog):
    valid_df = spark.range(12_345).select(F.lit("PAID").alias("status"))
    failing_df = spark.range(3).select(
        F.raise_error("made-up failure").cast("string").alias("status")
    )
    summary_df = summarize_profiles(
        profile_tables(spark, {"broken": failing_df, "good": valid_df})
    )
    assert_same_rows(
        summary_df,
        [("good", "status", "string", 12_345, "0.0000%", "0.0081%", "PAID → 12,345")],
    )
    assert "could not profile broken" in caplog.text


def test_empty_input_returns_empty_profile_and_preview(spark):
    assert profile_tables(spark, {}).isEmpty()
    assert profile_table(create_df(spark, [], "a int")).isEmpty()
    assert preview(create_df(spark, [], "a int"), 30).isEmpty()


def test_preview_sorts_by_value_with_nulls_last(spark):
    df = create_df(spark, [(None, "c"), (10, "b"), (9, None)], "size int, note string")
    assert_same_rows(
        preview(df, 2),
        [
            (1, "size", "9", 1),
            (1, "note", "—", 1),
            (2, "size", "10", 1),
            (2, "note", "b", 1),
        ],
    )


def test_profile_by_column_matches_default_profile(spark):
    rows = [
        ("f" * 32, 9, float("nan"), True),
        ("g", 10, 0.0, None),
        ("0" * 32, None, -0.0, False),
    ]
    rows += [(None, 10, 2.5, True)]
    df = create_df(
        spark,
        rows * 2,
        "`hashed.id` string, value bigint, frequency double, flag boolean",
    )
    assert_same_rows(profile_table(df, by_column=True), profile_table(df))


def test_columns_with_shared_values_are_profiled_independently(spark):
    digest = "f" * 32
    rows = [
        (digest, digest, None, float("nan")),
        (digest, "g", None, None),
        (None, "", None, 1.5),
    ] * 2
    df = create_df(spark, rows, "one string, other string, blank string, rate double")
    stat_columns = (
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "top_value",
        "top_value_freq",
    )
    assert_same_rows(
        profile_table(df, by_column=True).select(*stat_columns),
        [
            ("one", 6, 2, 1, digest, 4),
            ("other", 6, 0, 3, "", 2),
            ("blank", 6, 6, 0, None, None),
            ("rate", 6, 4, 1, "1.5", 2),
        ],
    )
    assert profile_table(df.limit(0), by_column=True).isEmpty()
