"""Streaming jobs.

Most jobs replay archived rows into a new bronze table in three loads, split by poll time.
After each load, the stream resumes from its checkpoint, processes the new rows and stops.
"""

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.control.table import get_enabled_destinations
from siltworks.jobs.data import (
    LAST_DAY,
    LAST_MONTH,
    MID_YEAR,
    DataFolder,
    hex_encode_columns,
)
from siltworks.operators.scd import POLLED_AT
from siltworks.runtime import run_concurrently, create_small_dataframe, union_all
from siltworks.sales.tables import BALANCES, ORDER_LINES, ORDERS, SPECS
from siltworks.sales.views import LiveCustomerSummary, LiveDailyVolume, LiveOrderLines
from siltworks.streaming import feeds
from siltworks.streaming.replay import split_by_poll_time
from siltworks.streaming.silver import refresh_silver
from siltworks.streaming.views import IncrementalView
from siltworks.tables.lake import Lake

LOAD_BOUNDARIES = (MID_YEAR, LAST_MONTH)


def replay_loads(data: DataFolder, lake: Lake, *destinations: str) -> Iterator[int]:
    """Append archived rows to the lake's bronze tables one load at a time, yielding each 1-based load number."""
    loads = {
        name: split_by_poll_time(data.bronze(name), LOAD_BOUNDARIES)
        for name in destinations
    }
    for index in range(len(LOAD_BOUNDARIES) + 1):
        run_concurrently(
            lake.spark,
            (
                partial(lake.bronze(name).append, loads[name][index])
                for name in destinations
            ),
        )
        yield index + 1


def silver_customers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream customers into an SCD2 table and return it."""
    return _stream_to_silver(spark, data_dir, "customers")


def silver_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into an SCD1 table and return it."""
    return _stream_to_silver(spark, data_dir, "orders")


def scd1_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines into an SCD1 table using a composite key and a binary sequence column."""
    return hex_encode_columns(
        _stream_to_silver(spark, data_dir, "order_lines"), ORDER_LINES.sequence
    )


def scd2_counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream account balances into an SCD2 table sequenced by a counter; one hot key has a very long history."""
    return _stream_to_silver(spark, data_dir, "balances")


def checkpointed_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input and silver counts for each run of the order stream, including a final run with no new rows."""
    lake = Lake.scratch(spark)
    silver = lake.silver("orders", SPECS["orders"])
    received_orders = lake.derived("received_orders")
    received_orders.create_if_absent(StructType.fromDDL("run_no int, OrderId bigint"))

    def run_stream(run_no: int) -> tuple[int, int, int]:
        def record_order_ids(batch: DataFrame) -> None:
            received_orders.latest().append(
                batch.selectExpr(f"{run_no} AS run_no", "OrderId")
            )

        return (
            run_no,
            refresh_silver(lake.bronze("orders"), silver, record_order_ids),
            silver.stored().row_count,
        )

    run_metrics = [
        run_stream(run_no)
        for run_no in replay_loads(DataFolder(spark, data_dir), lake, "orders")
    ]
    run_metrics.append(run_stream(len(run_metrics) + 1))
    orders_read = (
        received_orders.latest()
        .read()
        .groupBy("run_no")
        .agg(F.count_distinct("OrderId").alias("orders_read"))
    )
    report = create_small_dataframe(
        spark, run_metrics, "run_no int, rows_read bigint, silver_rows bigint"
    )
    report = report.join(orders_read, "run_no", "left").fillna(0)
    return report.select("run_no", "rows_read", "orders_read", "silver_rows")


def raw_stream_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `raw_<table>` for each enabled destination with bronze data; return row and poll counts per view."""
    data = DataFolder(spark, data_dir)
    lake = Lake.scratch(spark)
    destinations = {
        row.destination_table
        for row in get_enabled_destinations(data.table("ingestion_control")).collect()
    }
    bronze_tables = sorted(destinations.intersection(data.archived()))

    def compute_stream_metrics(name: str) -> DataFrame:
        data.adopt_archives(lake, [name])
        ingestion_counts = lake.derived(f"landings_{name}")
        feeds.count_ingested_rows(lake.bronze(name), ingestion_counts)
        return (
            ingestion_counts.latest()
            .read()
            .agg(
                F.lit(f"raw_{name}").alias("view_name"),
                F.lit(True).alias("has_bronze"),
                F.coalesce(F.sum("landed_rows"), F.lit(0)).alias("rows_streamed"),
                F.count_distinct(POLLED_AT).alias("polls"),
            )
        )

    missing_bronze = [
        (f"raw_{name}", False, None, None)
        for name in sorted(destinations.difference(bronze_tables))
    ]
    missing_bronze = create_small_dataframe(
        spark,
        missing_bronze,
        "view_name string, has_bronze boolean, rows_streamed bigint, polls bigint",
    )
    return union_all(
        [
            missing_bronze,
            *run_concurrently(
                spark, (partial(compute_stream_metrics, name) for name in bronze_tables)
            ),
        ]
    )


def gold_customer_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer summary from the order and customer streams and return it."""
    return _stream_to_view(LiveCustomerSummary, spark, data_dir)


def gold_daily_volume_stream(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Incrementally update daily volume for the trailing window from the order stream and return the table."""
    return _stream_to_view(partial(LiveDailyVolume, as_of=as_of), spark, data_dir)


def order_lines_joined_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join order lines to their headers as the two streams arrive independently; return the table."""
    return _stream_to_view(LiveOrderLines, spark, data_dir)


def repeat_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed balance changes into an append-only table and return it."""
    lake = Lake.scratch(spark)
    output = lake.derived("distinct_balances")
    for _ in replay_loads(DataFolder(spark, data_dir), lake, "balances"):
        feeds.forward_distinct(lake.bronze("balances"), BALANCES.sequence, output)
    return output.latest().read()


def order_changes_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed order change with the customer's segment and credit limit as of the change time."""
    data = DataFolder(spark, data_dir)
    lake = Lake.scratch(spark)
    order_columns = ["OrderId", "CustomerId", "TotalAmount", ORDERS.sequence]
    customer_columns = ["Segment", "CreditLimit"]
    customers = data.build_silver(lake, ["customers"])["customers"]
    output = lake.derived("enriched_order_changes")
    for _ in replay_loads(data, lake, "orders"):
        feeds.enrich_as_of(
            lake.bronze("orders"),
            order_columns,
            ORDERS.sequence,
            customers,
            customer_columns,
            output,
        )
    return output.latest().read()


def change_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed order changes by event-time hour and return the metrics table."""
    lake = Lake.scratch(spark)
    metrics = lake.derived("order_change_rate")
    for _ in replay_loads(DataFolder(spark, data_dir), lake, "orders"):
        feeds.monitor_change_rate(lake.bronze("orders"), ORDERS, metrics)
    return metrics.latest().read()


def _stream_to_silver(
    spark: SparkSession, data_dir: str, destination: str
) -> DataFrame:
    lake = Lake.scratch(spark)
    silver = lake.silver(destination, SPECS[destination])
    for _ in replay_loads(DataFolder(spark, data_dir), lake, destination):
        refresh_silver(lake.bronze(destination), silver)
    return silver.read()


def _stream_to_view(
    view_factory: Callable[[Lake], IncrementalView], spark: SparkSession, data_dir: str
) -> DataFrame:
    lake = Lake.scratch(spark)
    view = view_factory(lake)
    for _ in replay_loads(DataFolder(spark, data_dir), lake, *view.inputs):
        view.run()
    return view.read()
