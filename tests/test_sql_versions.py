"""The Spark jobs agree with their plain-SQL restatements run in DuckDB."""

from __future__ import annotations

import pytest

from panelwright import jobs
from panelwright.plans.sql_versions import SQL_BY_QUERY
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(SQL_BY_QUERY[name], path)
    assert_same_rows(actual, expected)
