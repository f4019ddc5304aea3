"""Check corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from vouchline.expected import load_expected_sql
from vouchline.llm.queries import benchmark_overlap, repeated_passages


@pytest.mark.parametrize("query", [benchmark_overlap, repeated_passages])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, load_expected_sql(query.__name__)
    )
