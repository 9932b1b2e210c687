"""Batch jobs that build, merge and repair silver tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.dates import clock_time
from siltworks.jobs.data import EXPORTED_AT, LAST_MONTH, DataFolder, hex_encode_columns
from siltworks.operators import merge, scd
from siltworks.operators.scd import END_AT, START_AT
from siltworks.sales.tables import CUSTOMERS, ORDER_LINES, ORDERS, SPECS
from siltworks.streaming.replay import split_by_poll_time
from siltworks.tables.lake import Lake
from siltworks.tables.silver import SilverSpec, SilverTable


def change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders to one row per version, including each version's bronze row count."""
    return scd.deduplicate(
        DataFolder(spark, data_dir).bronze("orders"), ORDERS, landed_rows=F.count("*")
    )


def scd1_current_state(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return the SCD1 customers table."""
    changes = DataFolder(spark, data_dir).bronze("customers")
    return _rebuild_silver_table(
        lake, "customers", changes, SilverSpec(CUSTOMERS, scd_type=1)
    ).read()


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its validity interval, computed directly from bronze."""
    return scd.history(DataFolder(spark, data_dir).bronze("customers"), CUSTOMERS)


def scd2_current_rows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the SCD2 balances table and return the current balance of each account."""
    return _rebuild_silver_table(
        lake, "balances", DataFolder(spark, data_dir).bronze("balances")
    ).current()


def scd2_rowversion_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild and return the SCD2 order lines table, using row versions as validity interval bounds."""
    changes = DataFolder(spark, data_dir).bronze("order_lines")
    silver = _rebuild_silver_table(
        lake, "order_lines", changes, SilverSpec(ORDER_LINES, scd_type=2)
    )
    return hex_encode_columns(
        silver.read().drop(ORDER_LINES.sequence), START_AT, END_AT
    )


def scd1_incremental_upsert(
    spark: SparkSession, data_dir: str, batch_from: date = LAST_MONTH
) -> DataFrame:
    """Load orders polled before `batch_from`, upsert the rest as one batch, and return each row with its `action`."""
    initial_load, batch = split_by_poll_time(
        DataFolder(spark, data_dir).bronze("orders"), [batch_from]
    )
    silver = _rebuild_silver_table(None, "orders", initial_load)
    changes = silver.upsert(batch)
    return merge.upsert_actions(silver.read(), changes, batch, ORDERS)


def scd2_incremental_merge(
    spark: SparkSession, data_dir: str, batch_from: date = LAST_MONTH
) -> DataFrame:
    """Load customers polled before `batch_from`, merge the rest as one batch, and return each version's `action`."""
    initial_load, batch = split_by_poll_time(
        DataFolder(spark, data_dir).bronze("customers"), [batch_from]
    )
    silver = _rebuild_silver_table(None, "customers", initial_load)
    changes = silver.upsert(batch)
    return merge.history_actions(silver.read(), changes, CUSTOMERS)


def scd1_snapshot_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync silver order lines with the source snapshot and return the inserts, updates and deletes."""
    data = DataFolder(spark, data_dir)
    changes = _rebuild_silver_table(
        None, "order_lines", data.bronze("order_lines")
    ).resync(data.source("order_lines"))
    return merge.change_actions(changes, ORDER_LINES.keys).drop(ORDER_LINES.sequence)


def scd2_close_deleted_keys(
    spark: SparkSession, data_dir: str, taken_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Close the open SCD2 versions of customers missing from the source snapshot and return the full history."""
    data = DataFolder(spark, data_dir)
    version_keys = ["CustomerId", START_AT]
    silver = _rebuild_silver_table(None, "customers", data.bronze("customers"))
    closed_versions = silver.close_deleted(
        data.source("customers"), clock_time(taken_at)
    ).filter(F.col(merge.SIGN) > 0)
    versions = silver.read().join(
        closed_versions.select(*version_keys, merge.SIGN), version_keys, "left"
    )
    closed_by_delete = F.isnotnull(merge.SIGN).alias("closed_by_delete")
    return versions.select(
        "CustomerId", "CustomerName", START_AT, END_AT, closed_by_delete
    )


def _rebuild_silver_table(
    lake: Lake | None,
    destination: str,
    changes: DataFrame,
    spec: SilverSpec | None = None,
) -> SilverTable:
    silver = (lake or Lake.scratch(changes.sparkSession)).silver(
        destination, spec or SPECS[destination]
    )
    silver.rebuild(changes)
    return silver
