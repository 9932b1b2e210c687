"""Tests for order statistics and approximate aggregates, checked against exact results."""

import random
import statistics
from bisect import bisect_right

import pytest

from siltworks.jobs import analytics, extraction, quality
from siltworks.jobs.data_sql import current
from siltworks.operators.quantiles import equi_depth_ranges, exact_median
from siltworks.runtime import create_small_dataframe
from tests.support import assert_rows_equal, query, collect_rows


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_balanced_ranges(ranges_df, values, num_ranges):
    values, (range_ids, lower_bounds, upper_bounds, sizes) = sorted(values), zip(
        *sorted(collect_rows(ranges_df))
    )
    assert range_ids == tuple(range(1, num_ranges + 1))
    assert (*lower_bounds, None) == (None, *upper_bounds)
    assert set(upper_bounds[:-1]) <= set(values)
    cumulative_counts = [bisect_right(values, bound) for bound in upper_bounds[:-1]] + [
        len(values)
    ]
    assert list(sizes) == [
        end - start for start, end in zip([0, *cumulative_counts], cumulative_counts)
    ]
    assert cumulative_counts == pytest.approx(
        [len(values) * i / num_ranges for i in range_ids], abs=0.005 * len(values) + 1
    )


def test_multi_pass_median_is_exact(spark, as_if_large):
    rng = random.Random(7)
    groups = {
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(300)],
        "tied": [5] * 100 + [rng.randrange(10) for _ in range(51)],
        None: [1, 2],
    }
    df = create_small_dataframe(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x bigint",
    )
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_rows_equal(exact_median(df, ["name"], "x", bins=8), expected)


@pytest.mark.parametrize("size", [1, 5, 100_000])
def test_equi_depth_ranges_are_balanced_despite_gaps(spark, size):
    df = spark.range(size).selectExpr("id * id * id - 1000 AS id")
    assert_balanced_ranges(
        equi_depth_ranges(df, "id", 16), [i**3 - 1000 for i in range(size)], 16
    )


def test_empty_table_has_no_ranges(spark):
    assert_rows_equal(equi_depth_ranges(spark.range(0), "id", 4), [])


def test_split_points_divide_source_evenly(spark, any_data_dir):
    ids = [
        order_id
        for (order_id,) in query(any_data_dir, "SELECT OrderId FROM source_orders")[1]
    ]
    assert_balanced_ranges(
        extraction.source_scan_split_points(spark, any_data_dir), ids, 32
    )


def test_column_profile_has_exact_row_and_null_counts_and_approx_distinct_count(
    spark, any_data_dir
):
    profiles = {
        row[:2]: row[2:]
        for row in collect_rows(quality.bronze_column_profile(spark, any_data_dir))
    }
    for table in (f"bronze_{name}" for name in quality.BRONZE_TABLES):
        columns, rows = query(any_data_dir, f"FROM {table}")
        for index, name in enumerate(columns):
            values = [row[index] for row in rows]
            row_count, null_count, approx_distinct = profiles.pop((table, name))
            assert (row_count, null_count) == (len(values), values.count(None))
            assert_close_count(approx_distinct, len(set(values) - {None}))
    assert not profiles


def test_lag_percentiles_are_within_rank_tolerance(spark, any_data_dir):
    monthly_stats = {
        row[:2]: row[2:]
        for row in collect_rows(quality.landing_lag_percentiles(spark, any_data_dir))
    }
    for table, key in (
        ("bronze_customers", "CustomerId"),
        ("bronze_orders", "OrderId"),
    ):
        reference_sql = f"""
            SELECT date_trunc('month', landed_at)::DATE, count(*), max(lag_hours),
                   quantile_disc(lag_hours, [0.495, 0.895, 0.985]), quantile_disc(lag_hours, [0.505, 0.905, 0.995])
            FROM (SELECT min(polled_at) AS landed_at, (epoch_us(landed_at) - epoch_us(ModifiedDate)) / 36e8 AS lag_hours
                  FROM {table} WHERE ModifiedDate IS NOT NULL GROUP BY {key}, ModifiedDate)
            GROUP BY 1"""
        for month, expected_count, expected_max, lower_bounds, upper_bounds in query(
            any_data_dir, reference_sql
        )[1]:
            actual_count, actual_max, *percentiles = monthly_stats.pop((table, month))
            assert (actual_count, actual_max) == (expected_count, expected_max)
            assert all(
                low <= value <= high
                for low, value, high in zip(lower_bounds, percentiles, upper_bounds)
            )
    assert not monthly_stats


def test_trailing_windows_have_exact_totals_and_approx_customer_counts(
    spark, any_data_dir
):
    reference_sql = f"""
        SELECT as_of, count(OrderId), sum(TotalAmount), count(DISTINCT CustomerId)
        FROM (SELECT DATE '2024-01-01' + range::INT AS as_of FROM range(366))
        LEFT JOIN {current("orders")} ON OrderDate BETWEEN as_of - 90 AND as_of
        GROUP BY as_of ORDER BY as_of"""
    daily_rows = sorted(
        collect_rows(analytics.trailing_active_customers(spark, any_data_dir))
    )
    for actual, expected in zip(
        daily_rows, query(any_data_dir, reference_sql)[1], strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_close_count(actual[3], expected[3])
