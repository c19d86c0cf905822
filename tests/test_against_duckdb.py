"""Every job with a DuckDB statement returns exactly that statement's rows."""

import pytest

from jobscope.plans import duckdb_sql, duckdb_sql_names, find_job

from .conftest import assert_same_rows, duck

NAMES = duckdb_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_sf001(spark, sf001, name):
    assert_same_rows(find_job(name)(spark, sf001), duckdb_sql(name), duck(sf001))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    assert_same_rows(find_job(name)(spark, odd), duckdb_sql(name), duck(odd))
