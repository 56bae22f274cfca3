"""Every job with a reference statement returns the same rows as DuckDB runs it."""

import pytest

from custlens.plans import exports, jobs, streams
from custlens.plans.reference_sql import reference_sql

from .frames import assert_same_rows, duckdb_result

SQL = reference_sql()
STREAMS = {"profile_ingest_stream", "channel_summary_stream", "rfm_metrics_stream"}


def run_job(spark, name, folder):
    module = streams if name in STREAMS else jobs if hasattr(jobs, name) else exports
    return getattr(module, name)(spark, folder)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(spark, name, which, request):
    folder = request.getfixturevalue(which)
    got = run_job(spark, name, folder).toPandas()
    want = duckdb_result(folder, SQL[name])
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-6)
