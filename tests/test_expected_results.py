"""Compare each SQL-expressible job with its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pulselake.queries.expected_sql import expected_sql, jobs_with_sql
from pulselake.queries.index import all_jobs
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    job = all_jobs()[name]
    reference_sql = expected_sql(name)
    # Inputs this small leave most cores idle, so run all three concurrently.
    with ThreadPoolExecutor() as pool:
        sample_result, edge_case_result, empty_result = pool.map(
            lambda data_dir: job(spark, data_dir).toArrow(),
            (sample_dir, odd_dir, empty_dir),
        )
    assert (
        sample_result.num_rows and edge_case_result.num_rows
    ), "the tables give the job nothing to find"
    assert_same_rows(sample_result, run_sql(reference_sql, sample_dir))
    assert_same_rows(edge_case_result, run_sql(reference_sql, odd_dir))
    assert_same_rows(empty_result, run_sql(reference_sql, empty_dir))
