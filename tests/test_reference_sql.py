"""Each job agrees with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from panelcast.plans import jobs
from panelcast.plans.sql_text import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_result

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    expected = duckdb_result(reference_sql(name), sf001)
    assert_same_rows(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    expected = duckdb_result(reference_sql(name), odd_dir)
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), expected)
