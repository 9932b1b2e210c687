"""Repair and rollback jobs for stored silver and gold tables, using a data folder for source and bronze data."""

from dataclasses import astuple
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.jobs.data import EXPORTED_AT, LAST_DAY, DataFolder
from siltworks.operators import merge
from siltworks.plans.repair import RepairSettings, run_repair, roll_back_polls
from siltworks.plans.transform import run_transform
from siltworks.runtime import create_small_dataframe, union_all
from siltworks.sales.gold import CUSTOMER_ORDER_SUMMARY
from siltworks.sales.tables import SPECS, build_control_rows
from siltworks.tables.lake import Lake
from siltworks.tables.stored import StoredTable

_COUNTS_SCHEMA = "table_name string, inserted bigint, updated bigint, deleted bigint, current_rows bigint"


def silver_repair_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    snapshot_time: datetime = EXPORTED_AT,
    as_of: date = EXPORTED_AT.date(),
) -> DataFrame:
    """Repair every silver table from its source export; return change counts per table and for the customer summary."""
    data = DataFolder(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    data.adopt_archives(lake)
    settings = RepairSettings(snapshot_time, allow_empty=True)
    result = run_repair(
        lake, data.as_source(), settings, as_of, control=data.table("ingestion_control")
    )
    silver_counts = [
        (*astuple(report), result.silvers[name].current().count())
        for name, report in result.reports.items()
    ]
    counts_df = create_small_dataframe(spark, silver_counts, _COUNTS_SCHEMA)
    previous_summary = result.earlier_gold.get(CUSTOMER_ORDER_SUMMARY.name)
    return (
        counts_df.union(_count_summary_changes(previous_summary))
        if previous_summary
        else counts_df
    )


def poll_rollback_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    poll_date: date = date(2024, 12, 9),
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Roll back one day's customer and order polls and return the action applied to each changed silver row."""
    table_names = ("customers", "orders")
    lake = lake or Lake.scratch(spark)
    control = build_control_rows(spark, *table_names)
    start_time = datetime.combine(poll_date, time())
    DataFolder(spark, data_dir).adopt_archives(lake, table_names)
    run_transform(lake, as_of, control)
    changes = roll_back_polls(
        lake, table_names, start_time, start_time + timedelta(days=1), as_of, control
    )

    def get_rollback_actions(name: str) -> DataFrame:
        actions = merge.removed_row_actions(
            changes[name], SPECS[name].versioning
        ).select(F.lit(f"silver_{name}"), "*")
        return actions.toDF(
            "table_name",
            "key_value",
            "ModifiedDate",
            "action",
            "new_modified",
            "new_end",
        )

    return union_all(map(get_rollback_actions, table_names))


def _count_summary_changes(earlier: StoredTable) -> DataFrame:
    latest = earlier.latest()
    actions = merge.change_actions(
        merge.diff_rows(earlier.read(), latest.read()), ["CustomerId"]
    )
    counts = (
        F.count_if(F.col("action") == action)
        for action in ("insert", "update", "delete")
    )
    return actions.agg(
        F.lit(CUSTOMER_ORDER_SUMMARY.name), *counts, F.lit(latest.row_count)
    )
