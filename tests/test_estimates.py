"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.compare import run_sql
from vouchline import jobs
from vouchline.expected import expand_sql
from vouchline.plans.estimates.exports import MONITORED_KEYS


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, expand_sql(query))[1]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_raw_profile(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        """SELECT table_name, column_name, count(*), count(*) - count(raw_text),
            max(if(data_type = 'VARCHAR', length(raw_text), NULL)), count(DISTINCT raw_text)
        FROM (SELECT *, @text(cell) AS raw_text FROM raw_cells)
        JOIN information_schema.columns USING (table_name, column_name)
        GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(map(tuple, jobs.approx_raw_profile(spark, data_dir).collect()))
    assert estimated == [(*row[:-1], approx_count(row[-1])) for row in expected]


def test_hot_keys(spark, data_dir):
    exact_counts = query_exact_rows(
        data_dir,
        """SELECT table_name, column_name, raw_text, count(*),
            sum(count(*)) OVER (PARTITION BY table_name, column_name)
        FROM (SELECT *, @text(cell) AS raw_text FROM raw_cells)
        GROUP BY table_name, column_name, raw_text""",
    )
    reported = {row[:3]: row for row in jobs.approx_hot_keys(spark, data_dir).collect()}
    assert reported
    for table, column, value, key_row_count, table_row_count in exact_counts:
        if value is None or column not in MONITORED_KEYS.get(table, ()):
            continue
        row = reported.pop((table, column, value), None)
        if row is None:
            assert key_row_count < 0.005 * table_row_count
        else:
            assert (
                key_row_count
                >= 0.0025 * table_row_count
                >= abs(row.approx_rows - key_row_count)
            )
            assert row.table_rows == table_row_count
    assert not reported


def test_payment_lag(spark, data_dir):
    lags = dict(
        query_exact_rows(
            data_dir,
            """SELECT referral_source, list_sort(list(epoch_us(transaction_at - referral_at) / 1e6))
            FROM (
                SELECT DISTINCT referral_source, referral_id, referral_at, transaction_at
                FROM clean_referrals JOIN clean_transactions USING (transaction_id)
                WHERE transaction_status = 'PAID'
            ) GROUP BY ALL""",
        )
    )
    estimated = jobs.approx_payment_lag(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimated} == {
        source: len(lags[source]) for source in lags
    }
    for source, count, *quantiles in estimated:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert lags[source][min_rank - 1] <= estimate <= lags[source][max_rank - 1]


def test_referee_reach(spark, data_dir):
    phones_by_day = defaultdict(set)
    query = "SELECT referral_at::DATE, referee_phone FROM clean_referrals WHERE referee_phone NOT NULL"
    for day, phone in query_exact_rows(data_dir, query):
        phones_by_day[day].add(phone)
    expected, cumulative_phones = [], set()
    for day in sorted(phones_by_day):
        cumulative_phones |= phones_by_day[day]
        rolling_phones = set().union(
            *(
                phones_by_day.get(day - timedelta(days_ago), ())
                for days_ago in range(30)
            )
        )
        expected.append(
            (
                day,
                *(
                    approx_count(len(phones))
                    for phones in (
                        phones_by_day[day],
                        rolling_phones,
                        cumulative_phones,
                    )
                ),
            )
        )
    assert (
        sorted(map(tuple, jobs.approx_referee_reach(spark, data_dir).collect()))
        == expected
    )
