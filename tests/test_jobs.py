"""Check every job with an exact result against its reference SQL on typical, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future
from importlib import import_module
from inspect import getmembers, isfunction, signature

import pytest
from pyspark.sql import SparkSession

from tests.support import Job, assert_matches_sql, running, get_selected_param_values

MODULES = "corrections runs streams silver history gold analytics quality control extraction upkeep".split()


def iter_jobs_with_sql() -> Iterator[tuple[Job, str | None]]:
    for name in MODULES:
        job_module = import_module(f"siltworks.jobs.{name}")
        sql_module = import_module(f"siltworks.jobs.{name}_sql")
        for function_name, function in getmembers(job_module, isfunction):
            if not function_name.startswith("_") and list(
                signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                yield function, getattr(sql_module, function_name.upper(), None)


REFERENCE_SQL = {job: sql for job, sql in iter_jobs_with_sql() if sql}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, any_data_dir: str
) -> Iterator[dict[Job, Future]]:
    with running(
        spark, get_selected_param_values(request, "job"), any_data_dir
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, results, any_data_dir):
    assert_matches_sql(results[job].result(), any_data_dir, REFERENCE_SQL[job])


def test_only_approximate_and_model_jobs_lack_reference_sql():
    assert {job.__name__ for job, sql in iter_jobs_with_sql() if not sql} == {
        "bronze_column_profile",
        "customer_value_clusters",
        "daily_order_forecast",
        "landing_lag_percentiles",
        "repeat_order_scores",
        "source_scan_split_points",
        "trailing_active_customers",
    }
