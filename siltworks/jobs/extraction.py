"""Jobs for single-poll incremental extraction and for planning parallel source reads."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.cursors import cursor_literal
from siltworks.jobs.data import EXPORTED_AT, DataFolder, hex_encode_columns
from siltworks.operators.extract import (
    compute_cursor,
    extract_new_rows,
    count_rows_per_bound,
)
from siltworks.operators.quantiles import equi_depth_ranges
from siltworks.operators.scd import POLLED_AT
from siltworks.plans.ingestion import PollSettings, poll
from siltworks.sales.tables import ORDER_LINES, ORDERS
from siltworks.sources.folder import ExportedTable
from siltworks.tables.bronze import BronzeTable
from siltworks.tables.lake import Lake

LOOKBACK_DAYS = (0, 1, 3, 7, 14, 30, 60, 90)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders the next poll would ingest. `at_cursor` flags those an exclusive lower bound would miss."""
    data = DataFolder(spark, data_dir)
    cursor = compute_cursor(data.bronze("orders"), ORDERS.sequence)
    pending = extract_new_rows(
        data.source("orders"), data.bronze("orders"), ORDERS.sequence, cursor
    )
    return pending.withColumn(
        "at_cursor", F.col(ORDERS.sequence).eqNullSafe(cursor_literal(cursor))
    )


def incremental_extract_rowversion(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Poll order lines by their binary row version and return the ingested rows, flagging new keys."""
    data = DataFolder(spark, data_dir)
    keys = list(ORDER_LINES.keys)
    bronze = _copy_bronze_table(data, lake, "order_lines")
    existing_keys = bronze.read().select(keys)
    source = ExportedTable(data.source("order_lines"))
    ingested = poll(
        source, bronze, ORDER_LINES.sequence, PollSettings(polled_at=EXPORTED_AT)
    ).rows.drop(POLLED_AT)
    matched_keys = (
        existing_keys.distinct()
        .join(ingested, keys, "semi")
        .withColumn("is_new_key", F.lit(False))
    )
    return hex_encode_columns(
        ingested.join(matched_keys, keys, "left").fillna({"is_new_key": True}),
        ORDER_LINES.sequence,
    )


def lookback_repoll(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Poll orders with a lookback and return the ingested rows. `recovered` flags those a regular poll would miss."""
    data = DataFolder(spark, data_dir)
    bronze = _copy_bronze_table(data, lake, "orders")
    below_cursor = F.col(ORDERS.sequence) < cursor_literal(
        bronze.cursor(ORDERS.sequence)
    )
    settings = PollSettings(lookback=lookback, polled_at=EXPORTED_AT)
    ingested = poll(
        ExportedTable(data.source("orders")), bronze, ORDERS.sequence, settings
    ).rows
    return ingested.drop(POLLED_AT).withColumn(
        "recovered", below_cursor.eqNullSafe(True)
    )


def lookback_sizing(
    spark: SparkSession, data_dir: str, candidate_days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Count the orders that each candidate lookback would read from the source and the orders it would ingest."""
    data = DataFolder(spark, data_dir)
    cursor = compute_cursor(data.bronze("orders"), ORDERS.sequence)
    bounds = {
        days: PollSettings(lookback=timedelta(days)).lower_bound(cursor)
        for days in candidate_days
    }
    row_counts = count_rows_per_bound(
        data.source("orders"), data.bronze("orders"), ORDERS.sequence, bounds
    )
    return row_counts.withColumnRenamed("choice", "lookback_days")


def source_scan_split_points(
    spark: SparkSession, data_dir: str, num_ranges: int = 32
) -> DataFrame:
    """Split the source table into order ID ranges with approximately equal row counts."""
    return equi_depth_ranges(
        DataFolder(spark, data_dir).source("orders"), "OrderId", num_ranges
    )


def _copy_bronze_table(
    data: DataFolder, lake: Lake | None, destination: str
) -> BronzeTable:
    bronze = (lake or Lake.scratch(data.spark)).bronze(destination)
    if not bronze.exists:
        bronze.append(data.bronze(destination))
    return bronze
