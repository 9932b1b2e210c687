"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import pytest

from siltworks.jobs import analytics, extraction, history, quality, silver
from siltworks.jobs.data import LAST_DAY, DataFolder
from siltworks.sales import gold
from tests.support import get_query_plan, session_settings


@pytest.fixture
def plan(spark, data_root):
    """Yield a function that returns a job's query plan, with auto-broadcast disabled to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda job: get_query_plan(job(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "job",
    [
        silver.change_dedup,
        silver.scd2_history,
        history.customers_as_of,
        history.scd2_tracked_columns,
        quality.source_silver_reconciliation,
    ],
    ids=lambda job: job.__name__,
)
def test_versioning_jobs_use_single_shuffle(plan, job):
    assert plan(job).count("Exchange") == 1


def test_bitemporal_history_shuffle_count_is_independent_of_poll_count(plan):
    assert (
        plan(history.customer_bitemporal_history).count(
            "Exchange hashpartitioning(CustomerId"
        )
        == 2
    )


def test_cursor_filter_is_pushed_down_to_source_and_bronze_scans(plan):
    assert (
        plan(extraction.incremental_extract).count("GreaterThanOrEqual(ModifiedDate,")
        == 2
    )


def test_trailing_window_filter_is_pushed_down_to_scan(plan):
    def compute_daily_volume(spark, data_dir):
        return gold.daily_order_volume(
            DataFolder(spark, data_dir).source("orders"), LAST_DAY
        )

    assert "GreaterThanOrEqual(OrderDate,2024-10-02)" in plan(compute_daily_volume)


def test_top_customers_prunes_text_columns_and_aggregates_before_shuffle(plan):
    physical_plan = plan(analytics.top_customers_trailing)
    assert "Remarks" not in physical_plan and "Notes" not in physical_plan
    assert "partial_max" in physical_plan and "WindowGroupLimit" in physical_plan


@pytest.mark.parametrize(
    "job",
    [
        history.orders_with_customer_as_of,
        history.order_customer_timeline,
        analytics.trailing_active_customers,
    ],
    ids=lambda job: job.__name__,
)
def test_temporal_joins_avoid_cartesian_products_and_python_udfs(
    plan, as_if_large, job
):
    physical_plan = plan(job)
    assert not [
        name
        for name in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if name in physical_plan
    ]
