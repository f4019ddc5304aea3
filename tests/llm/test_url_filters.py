"""Tests for URL filtering. All hosts and list entries are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.compare import assert_same_rows
from tests.llm.samples import add_conflicting_columns
from vouchline.llm.url_filters import ACTIONS, filter_urls, build_validity_intervals

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz, expected boolean"
ENTRIES_SCHEMA = "target string, action string, category string, listed_at timestamp_ntz, expires_at timestamp_ntz"


def day_to_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 1, 1) + timedelta(days=day_offset)
    )


def make_entry(target, action, listed_day, expiry_day=None, category="spam"):
    return (
        target,
        action,
        category,
        day_to_timestamp(listed_day),
        day_to_timestamp(expiry_day),
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        make_entry("A.test.", "block", 1),
        make_entry("http://a.test/", " Remove", 5),
        make_entry("a.test", "block", 8, 9),
    ]
    entries += [
        make_entry("a.test", "allow", 12),
        make_entry("a.test", "block", 12),
        make_entry("a.test", "block", 12, 13),
    ]
    entries += [
        make_entry(None, "block", 1),
        make_entry("b.test", None, 1),
        make_entry("b.test", "block", None),
    ]
    entries += [
        make_entry("b.test", "shrug", 1),
        make_entry("c.test", "block", 4, 4),
        make_entry("/path", "block", 1),
    ]
    intervals_df = build_validity_intervals(
        spark.createDataFrame(entries * 2, ENTRIES_SCHEMA)
    )
    assert_same_rows(
        intervals_df.select("target", "action", "valid_from", "valid_until"),
        [
            ("a.test", "block", day_to_timestamp(start), day_to_timestamp(end))
            for start, end in [(1, 5), (8, 9), (12, None)]
        ],
    )


def test_url_normalization_allow_rules_and_edge_cases(spark):
    entries = [
        make_entry("bad.test", "block", 10, 20),
        make_entry("ok.bad.test", "allow", 12),
        make_entry("x.test/a b", "block", 0),
    ]
    entries += [
        make_entry("bad.test/docs", "allow", 0),
        make_entry("[2001:db8::1]", "block", 0),
    ]
    cases = [
        *[("https://bad.test", day, 10 <= day < 20) for day in (9, 10, 19, 20)],
        *[(" HTTP://user@WWW.Bad.Test.:8080/x?y#z", 15, True)] * 2,
        ("https://notbad.test/", 15, False),
        ("https://bad.test.example/", 15, False),
        ("https://good.test/?next=me@bad.test", 15, False),
        ("https://a.ok.bad.test/", 11, True),
        ("https://a.ok.bad.test/", 12, False),
        ("bad.test/docs/page", 15, False),
        ("bad.test/docs2", 15, True),
        ("//x.test//a%20b/c", 1, True),
        ("http://x.test/%zz", 1, False),
        ("http://[2001:DB8::1]:80/", 1, True),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 15, True),
        *[(url, 15, False) for url in (None, "", "?", "::::")],
        ("https://bad.test", None, False),
        (None, None, False),
    ]
    captures_df = add_conflicting_columns(
        spark.createDataFrame(
            [
                (url, day_to_timestamp(day), is_blocked)
                for url, day, is_blocked in cases
            ],
            CAPTURES_SCHEMA,
        )
    )
    captures_df = captures_df.selectExpr("*", "'old' AS rule", "'old' AS version")
    result_df = filter_urls(captures_df, spark.createDataFrame(entries, ENTRIES_SCHEMA))
    assert result_df.columns == [*captures_df.columns, "blocked"]
    assert_same_rows(
        result_df.select("url", "fetched_at", "blocked"),
        captures_df.select("url", "fetched_at", "expected"),
    )


def test_matches_log_replay_with_skewed_host(spark, tiny_tasks):
    rng = random.Random(3)
    hosts = ["hot.test", "a.hot.test", "b.a.hot.test", "cold.test"]
    paths = ["", "/x", "/x/y"]
    targets = [host + path for host in hosts for path in paths]
    entries = [
        make_entry(
            rng.choice(targets), rng.choice(ACTIONS), day, rng.choice([None, day + 2])
        )
        for day in rng.choices(range(60), k=150)
    ]
    captures = [
        (
            f"https://{rng.choice(targets[:1] * 6 + targets)}/{n}",
            day_to_timestamp(n % 70),
            None,
        )
        for n in range(400)
    ]

    def replay_log(url, fetched_at):
        host, _, path = url.removeprefix("https://").partition("/")
        for target in sorted(
            targets, key=lambda name: (name.count("."), name.count("/")), reverse=True
        ):
            domain, slash, path_prefix = target.partition("/")
            prior_entries = [
                row for row in entries if row[0] == target and row[3] <= fetched_at
            ]
            if (
                prior_entries
                and f".{host}".endswith(f".{domain}")
                and path.startswith(path_prefix + slash)
            ):
                _, action, _, _, expires_at = max(
                    prior_entries,
                    key=lambda e: (e[3], ACTIONS.index(e[1]), e[4] is None),
                )
                if action != "remove" and (
                    expires_at is None or fetched_at < expires_at
                ):
                    return url, action == "block", target
        return url, False, None

    result_df = filter_urls(
        spark.createDataFrame(captures, CAPTURES_SCHEMA),
        spark.createDataFrame(entries, ENTRIES_SCHEMA),
    )
    assert_same_rows(
        result_df.select("url", "blocked", "rule.target"),
        [replay_log(*row[:2]) for row in captures],
    )


def test_empty_tables(spark):
    captures_df = spark.createDataFrame(
        [("http://a.test", day_to_timestamp(1), False)], CAPTURES_SCHEMA
    )
    entries_df = spark.createDataFrame(
        [make_entry("a.test", "block", 0)], ENTRIES_SCHEMA
    )
    assert filter_urls(captures_df.limit(0), entries_df).collect() == []
    assert [
        (row.blocked, row.rule)
        for row in filter_urls(captures_df, entries_df.limit(0)).collect()
    ] == [(False, None)]
