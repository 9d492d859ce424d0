"""Every job with a SQL statement returns what DuckDB returns for it."""

from __future__ import annotations

import pytest

from framewise.expected_sql import all_sql
from framewise.plans import queries

from compare import assert_same_rows, duckdb_rows

CASES = sorted(all_sql())


def _job(name):
    return getattr(queries, f"run_{name}")


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    got = _job(name)(spark, data_dir)
    want = duckdb_rows(all_sql()[name], data_dir)
    assert_same_rows(got, want)
