"""Every job with check SQL equals DuckDB's answer on the same tables."""

import pytest

from shelfmix import jobs
from shelfmix.checks.check_sql import all_sql
from tests.sqlcheck import diff_rows, duckdb_rows

# SQL names whose job function has another name.
JOB_FOR = {"join_product_units": "sales_profile_join_route"}
SQL = all_sql()


def _check(spark, data_dir, name):
    job = getattr(jobs, JOB_FOR.get(name, name))
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, SQL[name])
    assert list(df.columns) == list(cols)
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


TIME_BASED = ["daypart_profile", "weekly_store_units", "monthly_sales_profile", "store_day_anomalies",
              "units_forecast", "profile_drift", "ingest_sales_drops"]
