"""Tests for model accuracy on held-out data and robustness to sparse or degenerate training data."""

from datetime import date

import numpy as np
import pytest

from siltworks.jobs import analytics
from siltworks.jobs.data import DataFolder
from siltworks.jobs.data_sql import current
from siltworks.sales import models
from tests import shop
from tests.support import assert_rows_equal, query, collect_rows

ORDERS = current("orders")


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def read_orders_before(spark, data_dir, cutoff_date):
    return (
        DataFolder(spark, data_dir)
        .current("orders", "CustomerId", "OrderDate")
        .where(f"OrderDate < '{cutoff_date}'")
    )


def test_forecast_beats_recent_mean_without_data_leakage(spark, large_dir):
    forecast_pdf = analytics.daily_order_forecast(spark, large_dir).toPandas()
    baseline_sql = f"SELECT count(*) / 28 FROM {ORDERS} WHERE OrderDate BETWEEN '2024-11-03' AND '2024-11-30'"
    [(baseline,)] = query(large_dir, baseline_sql)[1]
    assert (
        forecast_pdf.forecast_orders - forecast_pdf.actual_orders
    ).abs().mean() < 0.6 * (baseline - forecast_pdf.actual_orders).abs().mean()

    train_df = read_orders_before(spark, large_dir, "2024-12-01")
    backtest_df = models.forecast_daily_orders(
        train_df, date(2023, 10, 1), date(2024, 11, 30), 28
    )
    assert_rows_equal(
        backtest_df.drop("actual_orders"),
        zip(forecast_pdf.forecast_date, forecast_pdf.forecast_orders),
    )


@pytest.mark.parametrize("import_day", ["2024-03-05", "2024-11-28"])
def test_forecast_is_robust_to_bulk_import_outlier(spark, import_day):
    baseline_df = spark.range(4270).selectExpr(
        "date_add(DATE '2023-10-01', int(id DIV 10)) AS OrderDate"
    )
    orders_df = baseline_df.union(spark.range(2000).selectExpr(f"DATE '{import_day}'"))
    forecast_df = models.forecast_daily_orders(
        orders_df, date(2023, 10, 1), date(2024, 11, 30), 7
    )
    assert [forecast for _, forecast, _ in collect_rows(forecast_df)] == pytest.approx(
        [10] * 7, abs=1
    )


def test_forecast_handles_less_than_one_week_of_training_data(spark):
    orders_df = spark.range(9).selectExpr(
        "IF(id < 6, DATE '2024-04-01', DATE '2024-04-02') AS OrderDate"
    )
    forecast_rows = sorted(
        collect_rows(
            models.forecast_daily_orders(
                orders_df, date(2024, 4, 1), date(2024, 4, 3), 7
            )
        )
    )
    assert [forecast for _, forecast, _ in forecast_rows] == [3, 3, 3, 3, 6, 3, 0]


def test_repeat_order_scores_meet_auc_and_calibration_targets_without_data_leakage(
    spark, large_dir
):
    scores_pdf = analytics.repeat_order_scores(spark, large_dir).toPandas()
    num_positives = scores_pdf.reordered.sum()
    num_negatives = (~scores_pdf.reordered).sum()
    area_under_roc = (
        scores_pdf.score.rank()[scores_pdf.reordered].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert area_under_roc >= 0.72
    assert scores_pdf.score.mean() == pytest.approx(
        scores_pdf.reordered.mean(), abs=0.1
    )

    backtest_df = models.repeat_order_scores(
        read_orders_before(spark, large_dir, "2024-10-01"), date(2024, 10, 1), 90
    )
    assert_rows_equal(
        backtest_df.select("CustomerId", "score"),
        zip(scores_pdf.CustomerId, scores_pdf.score),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_value_clusters_are_compact_and_ordered(spark, data_root, folder):
    clusters_pdf = analytics.customer_value_clusters(
        spark, str(data_root / folder)
    ).toPandas()
    features = np.log1p(
        clusters_pdf[["order_count", "lifetime_value"]]
        .astype(float)
        .fillna(0)
        .clip(lower=0)
        .to_numpy()
    )
    features, tiers = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), clusters_pdf.cluster_no.to_numpy()
    assert set(tiers) == set(range(5))

    centroids = np.array([features[tiers == tier].mean(axis=0) for tier in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == tiers).mean() >= 0.95
    assert ((features - centroids[tiers]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_customers_with_identical_features_share_one_tier(spark):
    orders_df = shop.table(
        spark, "orders", [shop.order(i, i, None, 5, modified=1) for i in range(3)]
    )
    assert_rows_equal(models.value_tiers(orders_df, 5).select("cluster_no"), [(0,)] * 3)


def test_forecast_is_finite_and_non_negative_for_every_day(spark, any_data_dir):
    daily_counts = dict(
        query(any_data_dir, f"SELECT OrderDate, count(*) FROM {ORDERS} GROUP BY 1")[1]
    )
    forecast_rows = sorted(
        collect_rows(analytics.daily_order_forecast(spark, any_data_dir))
    )
    expected = [
        (day, daily_counts.get(day, 0))
        for day in (date(2024, 12, day_of_month) for day_of_month in range(1, 29))
    ]
    assert [(day, actual) for day, _, actual in forecast_rows] == expected
    assert all(0 <= forecast < float("inf") for _, forecast, _ in forecast_rows)


def test_every_past_customer_has_repeat_order_probability(spark, any_data_dir):
    reference_sql = f"""
        SELECT CustomerId, count_if(OrderDate < '2024-10-01') AS past_orders,
               bool_or(OrderDate BETWEEN '2024-10-01' AND '2024-12-29')
        FROM {ORDERS} WHERE CustomerId IS NOT NULL GROUP BY 1 HAVING past_orders > 0"""
    scores_df = analytics.repeat_order_scores(spark, any_data_dir)
    assert_rows_equal(
        scores_df.where("score BETWEEN 0 AND 1").drop("score"),
        query(any_data_dir, reference_sql)[1],
    )


def test_every_customer_with_orders_has_value_tier(spark, any_data_dir):
    reference_sql = f"SELECT CustomerId, count(*), sum(TotalAmount) FROM {ORDERS} WHERE CustomerId IS NOT NULL GROUP BY 1"
    tiers_df = analytics.customer_value_clusters(spark, any_data_dir)
    assert_rows_equal(
        tiers_df.where("cluster_no BETWEEN 0 AND 4").drop("cluster_no"),
        query(any_data_dir, reference_sql)[1],
    )
