"""Every query with reference SQL matches DuckDB on the same tables."""

import os

import pytest

from loadcurve.jobs import find_job
from loadcurve.plans.oracle import oracle_queries
from oracle_compare import diff_rows, duckdb_rows

QUERIES = oracle_queries()
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} folder")
    got = [tuple(r) for r in find_job(name)(spark, data_dir).collect()]
    _, want = duckdb_rows(data_dir, QUERIES[name])
    assert diff_rows(got, want) == []
