"""End-to-end pipeline runs that use a data folder in place of the source database and existing bronze data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.control.manifest import PROD_SPEC_NAME
from siltworks.control.table import import_control_table
from siltworks.jobs.data import EXPORTED_AT, LAST_DAY, DataFolder
from siltworks.operators.scd import END_AT
from siltworks.plans.daily import deploy, run_daily
from siltworks.plans.ingestion import POLLED, PollSettings, run_ingestion
from siltworks.plans.transform import run_transform
from siltworks.runtime import run_concurrently, create_small_dataframe, union_all
from siltworks.sales.gold import CUSTOMER_ORDER_SUMMARY, DAILY_ORDER_VOLUME, GOLD_TABLES
from siltworks.sales.tables import build_control_rows
from siltworks.tables.lake import Lake

_POLL_SETTINGS = PollSettings(polled_at=EXPORTED_AT)
_SUMMARY_SCHEMA = "CustomerId bigint, CustomerName string, order_count bigint, lifetime_value decimal(28,2)"


def open_deployment(data: DataFolder, lake: Lake | None) -> Lake:
    """Return the lake, seeding any missing control, spec and bronze tables from the data folder."""
    lake = lake or Lake.scratch(data.spark)
    tasks = [partial(data.adopt_archives, lake)]
    if not lake.control().exists:
        tasks.append(
            lambda: import_control_table(
                lake.control(), data.table("ingestion_control")
            )
        )
    if not lake.specs().exists:
        tasks.append(lambda: lake.specs().replace(data.table("deployed_specs")))
    run_concurrently(data.spark, tasks)
    return lake


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = EXPORTED_AT.date(),
) -> DataFrame:
    """Reconcile, poll and transform, then return the gold customer summary (empty if its refresh was skipped)."""
    data = DataFolder(spark, data_dir)
    lake = open_deployment(data, lake)
    result = run_daily(lake, PROD_SPEC_NAME, as_of, data.as_source(), _POLL_SETTINGS)
    if CUSTOMER_ORDER_SUMMARY.name not in result.transform.up_to_date:
        return create_small_dataframe(spark, [], _SUMMARY_SCHEMA)
    return lake.gold(CUSTOMER_ORDER_SUMMARY.name).read()


def initial_full_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = EXPORTED_AT.date(),
) -> DataFrame:
    """Deploy the pipeline for customers and orders, run a full load, and return the gold daily order volume."""
    lake = lake or Lake.scratch(spark)
    deploy(
        lake,
        PROD_SPEC_NAME,
        "exports",
        seed=build_control_rows(spark, "customers", "orders"),
    )
    run_daily(
        lake,
        PROD_SPEC_NAME,
        as_of,
        DataFolder(spark, data_dir).as_source(),
        _POLL_SETTINGS,
    )
    return lake.gold(DAILY_ORDER_VOLUME.name).read()


def ingestion_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest using the deployed spec as is; return each destination's status and ingested and bronze row counts."""
    data, lake = DataFolder(spark, data_dir), lake or Lake.scratch(spark)
    data.adopt_archives(lake)
    reports = run_ingestion(
        lake,
        PROD_SPEC_NAME,
        data.as_source(),
        _POLL_SETTINGS,
        specs=data.table("deployed_specs"),
    )
    polled_tables = [
        report.destination for report in reports if report.status == POLLED
    ]
    bronze_counts = dict(
        zip(
            polled_tables,
            run_concurrently(
                spark, (lake.bronze(name).read().count for name in polled_tables)
            ),
        )
    )
    rows = (
        (
            report.destination,
            report.status,
            report.rows_landed,
            bronze_counts.get(report.destination),
        )
        for report in reports
    )
    return create_small_dataframe(
        spark,
        rows,
        "destination_table string, status string, rows_landed bigint, bronze_rows bigint",
    )


def transform_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = LAST_DAY
) -> DataFrame:
    """Build silver and gold from bronze; return row counts per table, plus open version counts for SCD2 tables."""
    data, lake = DataFolder(spark, data_dir), lake or Lake.scratch(spark)
    data.adopt_archives(lake)
    result = run_transform(lake, as_of, control=data.table("ingestion_control"))

    def count_rows(
        table_name: str, df: DataFrame, keeps_history: bool = False
    ) -> DataFrame:
        open_row_aggs = (
            [F.count_if(F.isnull(END_AT)).alias("open_rows")] if keeps_history else []
        )
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            *open_row_aggs,
        )

    silver_counts = [
        count_rows(f"silver_{name}", table.read(), table.spec.keeps_history)
        for name, table in result.silvers.items()
    ]
    gold_counts = [
        count_rows(table.name, lake.gold(table.name).read())
        for table in GOLD_TABLES
        if table.name in result.up_to_date
    ]
    return union_all(
        [
            create_small_dataframe(
                spark, [], "table_name string, row_count bigint, open_rows bigint"
            ),
            *silver_counts,
            *gold_counts,
        ]
    )
