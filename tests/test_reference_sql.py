"""Every job with a SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from tests.conftest import bag, data_root, duckdb_rows
from upperair.plans import jobs
from upperair.plans.reference_sql import reference_sql, sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, folder, name):
    tables = os.path.join(data_root(), folder)
    job = getattr(jobs, f"{name}_job")
    df = job(spark, tables)
    cols, expected = duckdb_rows(tables, reference_sql(name))
    assert df.columns == cols
    got = df.collect()
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)
