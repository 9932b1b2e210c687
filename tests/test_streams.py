"""Test that streams resume from checkpoints and process redelivered batches idempotently."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from siltworks.errors import ConfigurationError
from siltworks.operators.scd import POLLED_AT
from siltworks.sales import gold
from siltworks.sales.tables import ORDERS, SPECS
from siltworks.sales.views import LiveCustomerSummary, LiveDailyVolume, LiveOrderLines
from siltworks.streaming import feeds
from siltworks.streaming.silver import refresh_silver
from siltworks.tables.silver import SilverSpec
from siltworks.tables.stored import StoredTable
from tests import shop
from tests.shop import april, order
from tests.support import (
    assert_rows_equal,
    failing_after_each_batch,
    collect_rows,
    session_settings,
)

DAY = date(2024, 4, 2)
# Use enough rows that a small update patches the silver table instead of triggering a full rewrite.
MANY_ORDERS = [order(100 + i, 100 + i, DAY, 1, modified=1) for i in range(30)]
MANY_CUSTOMERS = [(100 + i, "Regular", april(1)) for i in range(30)]


def stream_with_failures(lake, loads, run_stream):
    """Append each load to bronze, inject a stream failure after the batch is written, then retry."""
    for day, rows in enumerate(loads, start=5):
        shop.append_to_bronze(lake, "orders", rows, polled_on=day)
        with failing_after_each_batch():
            run_stream()
        run_stream()


def test_refresh_reads_new_rows_in_bounded_batches_through_raw_view(spark, lake):
    silver = lake.silver("customers", SPECS["customers"])
    batches = []
    for rows in shop.CUSTOMER_LOADS:
        shop.append_to_bronze(lake, "customers", rows)
    with session_settings(spark, {"spark.siltworks.maxBatchBytes": "1"}):
        assert (
            refresh_silver(lake.bronze("customers"), silver, after_batch=batches.append)
            == 8
        )
    assert len(batches) == 3
    assert refresh_silver(lake.bronze("customers"), silver) == 0
    assert_rows_equal(silver.read(), shop.CUSTOMER_HISTORY)
    assert spark.table("raw_customers").isStreaming
    assert spark.table("raw_customers").schema == lake.bronze("customers").schema


def test_adopted_archive_is_streamed_in_place_without_modification(
    spark, lake, tmp_path
):
    archive = tmp_path / "archive"
    bronze = lake.bronze("orders")
    silver = lake.silver("orders", SPECS["orders"])
    shop.table(spark, "orders", MANY_ORDERS).withColumn(
        POLLED_AT, F.col("ModifiedDate")
    ).write.parquet(str(archive))
    original_files = sorted(archive.iterdir())
    bronze.adopt(str(archive))
    assert refresh_silver(bronze, silver) == len(MANY_ORDERS)
    shop.append_to_bronze(lake, "orders", shop.CURRENT_ORDERS)
    assert refresh_silver(bronze, silver) == len(shop.CURRENT_ORDERS)
    assert_rows_equal(silver.read(), MANY_ORDERS + shop.CURRENT_ORDERS)
    assert sorted(archive.iterdir()) == original_files


def test_new_column_evolves_silver_schema_without_reprocessing_bronze(spark, lake):
    bronze = lake.bronze("orders")
    silver = lake.silver("orders", SPECS["orders"])
    bronze.append(
        shop.table(spark, "orders", MANY_ORDERS)
        .drop("Status")
        .withColumn(POLLED_AT, F.col("ModifiedDate"))
    )
    refresh_silver(bronze, silver)
    [base] = silver.stored().parts
    shop.append_to_bronze(lake, "orders", [order(100, 100, DAY, 1, modified=2)])
    assert refresh_silver(bronze, silver) == 1
    assert silver.stored().parts[0] == base
    assert_rows_equal(
        silver.read().groupBy("Status").count(), [("placed", 1), (None, 29)]
    )


def test_each_distinct_row_is_forwarded_once(lake):
    first_load = shop.ORDER_LOADS[2]
    output = lake.derived("distinct")
    forward = partial(
        feeds.forward_distinct, lake.bronze("orders"), ORDERS.sequence, output
    )
    stream_with_failures(
        lake, [first_load * 2, first_load + shop.ORDER_LOADS[0]], forward
    )
    assert_rows_equal(output.latest().read(), first_load + shop.ORDER_LOADS[0])


def test_change_rate_counts_redelivered_versions_once(lake):
    metrics = lake.derived("rate")
    monitor = partial(feeds.monitor_change_rate, lake.bronze("orders"), ORDERS, metrics)
    stream_with_failures(
        lake,
        [shop.ORDER_LOADS[0][:3], shop.ORDER_LOADS[0][1:] + shop.ORDER_LOADS[2][1:]],
        monitor,
    )
    assert_rows_equal(
        metrics.latest().read(),
        [(april(1), 6, 4, april(5), april(6)), (april(4), 1, 1, april(6), april(6))],
    )


@pytest.mark.parametrize(
    ("feed", "driven_by"),
    [(feeds.forward_distinct, ORDERS.sequence), (feeds.monitor_change_rate, ORDERS)],
)
def test_late_arriving_row_scans_only_affected_partitions(
    spark, lake, monkeypatch, feed, driven_by
):
    monthly_orders = [
        (month, 1, DAY, None, "placed", datetime(2023, month, 1))
        for month in range(1, 13)
    ]
    read_partitions = StoredTable.read_partitions
    scanned_files = []

    def spy_read_partitions(table, partitions):
        scanned_files.extend(read_partitions(table, partitions).inputFiles())
        return read_partitions(table, partitions)

    monkeypatch.setattr(StoredTable, "read_partitions", spy_read_partitions)
    for rows in (monthly_orders, [monthly_orders[0], monthly_orders[-1]]):
        shop.append_to_bronze(lake, "orders", rows)
        feed(lake.bronze("orders"), driven_by, lake.derived("output"))
    assert_rows_equal(
        spark.read.parquet(*scanned_files).select("OrderId"), [(1,), (12,)]
    )


def test_each_row_is_enriched_once_with_version_valid_at_event_time(spark, lake):
    customers = lake.silver("customers", SPECS["customers"])
    output = lake.derived("stamped")
    customers.rebuild(
        shop.table(
            spark,
            "customers",
            MANY_CUSTOMERS + [row[:3] for row in shop.CUSTOMER_HISTORY],
        )
    )
    columns = ["CustomerId", ORDERS.sequence]
    enrich = partial(
        feeds.enrich_as_of,
        lake.bronze("orders"),
        columns,
        columns[1],
        customers,
        ["CustomerName"],
        output,
    )
    stream_with_failures(lake, shop.ORDER_LOADS[1:], enrich)
    assert_rows_equal(
        output.latest().read(),
        [
            (1, april(3), "Acme Ltd", april(3)),
            (None, april(3), None, None),
            (2, april(3), "Birch", april(1)),
            (1, april(2), "Acme Co", april(2)),
            (1, april(4), "Acme Ltd", april(3)),
            (1, None, None, None),
        ],
    )


def test_live_aggregates_retract_previous_values_of_updated_orders(lake):
    summary = LiveCustomerSummary(lake)
    volume = LiveDailyVolume(lake, shop.AS_OF)
    shop.append_to_bronze(lake, "customers", MANY_CUSTOMERS)
    shop.append_to_bronze(
        lake, "orders", [*MANY_ORDERS, order(1, None, date(2024, 4, 3), 5, modified=1)]
    )
    summary.run()
    volume.run()

    shop.append_to_bronze(lake, "customers", [(103, "Renamed", april(2))])
    reassigned_order = order(100, 101, DAY, 1, modified=2)
    null_amount_order = order(102, 102, DAY, None, modified=2)
    shop.append_to_bronze(
        lake,
        "orders",
        [reassigned_order, null_amount_order, order(1, None, None, 6, modified=2)],
    )
    with failing_after_each_batch():
        summary.run()
    summary.run()
    volume.run()

    orders_df, customers_df = (
        lake.silver(name, SPECS[name]).current() for name in ("orders", "customers")
    )
    assert_rows_equal(
        summary.read(),
        collect_rows(gold.customer_order_summary(orders_df, customers_df)),
    )
    assert_rows_equal(volume.read(), [(DAY, 30, 29)])
    assert all(len(view.stored().parts) > 1 for view in (summary, volume))


def test_live_views_publish_only_gold_rows_after_each_batch(spark, lake):
    lake = replace(lake, catalog_schema="default")
    shop.append_to_bronze(
        lake, "customers", [row for load in shop.CUSTOMER_LOADS for row in load]
    )
    shop.append_to_bronze(
        lake, "orders", [row for load in shop.ORDER_LOADS for row in load]
    )
    with failing_after_each_batch():
        LiveDailyVolume(lake, shop.AS_OF).run()
    for published_df in (
        lake.gold(LiveDailyVolume.name).read(),
        spark.table(f"default.{LiveDailyVolume.name}"),
    ):
        assert published_df.dtypes == [
            ("OrderDate", "date"),
            ("order_count", "bigint"),
            ("revenue", "decimal(28,2)"),
        ]
        assert_rows_equal(published_df, shop.DAILY_VOLUME)

    LiveDailyVolume(lake, date(2024, 4, 11)).run()
    assert_rows_equal(
        spark.table(f"default.{LiveDailyVolume.name}"), shop.DAILY_VOLUME[1:]
    )
    LiveCustomerSummary(lake).run()
    assert_rows_equal(
        spark.table(f"default.{LiveCustomerSummary.name}"), shop.CUSTOMER_SUMMARY
    )


def test_small_view_is_compacted_without_rereading_silver(lake, monkeypatch):
    volume = LiveDailyVolume(lake, shop.AS_OF)
    shop.append_to_bronze(lake, "orders", MANY_ORDERS)
    volume.run()
    monkeypatch.setattr(
        volume, "compute", lambda _: pytest.fail("the view was recomputed")
    )
    for order_id in (1, 2):
        shop.append_to_bronze(lake, "orders", [order(order_id, 1, DAY, 5, modified=1)])
        volume.run()
    assert len(volume.stored().parts) == 2
    assert_rows_equal(volume.read(), [(DAY, 32, 40)])


def test_live_order_lines_reflect_late_headers_and_deleted_lines(spark, lake):
    lines = [
        (order_id, 1, 7, 1, Decimal(1), b"\x01") for order_id in [1, *range(100, 130)]
    ]
    view = LiveOrderLines(lake)
    shop.append_to_bronze(lake, "order_lines", lines)
    shop.append_to_bronze(lake, "orders", MANY_ORDERS)
    view.run()
    assert_rows_equal(view.read().filter("NOT has_order").select("OrderId"), [(1,)])

    shop.append_to_bronze(lake, "orders", [order(1, 2, DAY, 1, modified=1)])
    lake.silver("order_lines", SPECS["order_lines"]).resync(
        shop.table(spark, "order_lines", lines[:2])
    )
    view.run()
    assert_rows_equal(
        view.read().select("OrderId", "has_order", "CustomerId"),
        [(1, True, 2), (100, True, 100)],
    )


def test_live_view_rejects_silver_table_with_incompatible_spec(spark, lake):
    shop.append_to_bronze(lake, "orders", MANY_ORDERS)
    lake.silver("orders", SilverSpec(ORDERS, scd_type=2)).rebuild(
        lake.bronze("orders").read()
    )
    with pytest.raises(ConfigurationError, match="silver_orders"):
        LiveDailyVolume(lake, shop.AS_OF).run()
