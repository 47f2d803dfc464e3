"""Test every job that has an exact result against its SQL definition, run in DuckDB."""

import pytest

from feederlake import jobs
from feederlake.definitions import get_sql_definition
from tests.support import assert_matches_sql

# These jobs have no single correct result, so they are tested for accuracy instead.
APPROXIMATE_JOBS = {
    "approx_heavy_circuits",
    "approx_hosting_quantiles",
    "approx_section_coverage",
    "circuit_clusters",
    "interconnection_cost_model",
    "project_cancellation_risk",
    "qa_sample_by_circuit",
}


@pytest.mark.parametrize("name", sorted(set(jobs.__all__) - APPROXIMATE_JOBS))
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), data_dir, get_sql_definition(name)
    )
