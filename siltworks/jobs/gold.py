"""Jobs that publish gold tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.dates import month_ends
from siltworks.jobs.data import LAST_DAY, LAST_MONTH, DataFolder
from siltworks.operators import scd
from siltworks.operators.polls import daily_snapshots
from siltworks.plans.transform import refresh_gold
from siltworks.sales import gold
from siltworks.sales.tables import ORDERS, PRODUCTS, SPECS
from siltworks.streaming.replay import split_by_poll_time
from siltworks.tables.lake import Lake


def gold_customer_order_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build silver, then publish and return each customer's order count and lifetime value."""
    return _publish_gold_table(
        gold.CUSTOMER_ORDER_SUMMARY, DataFolder(spark, data_dir), lake, as_of=None
    )


def gold_daily_order_volume(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date | None = LAST_DAY,
) -> DataFrame:
    """Build silver, then publish and return daily order count and revenue for the trailing window."""
    return _publish_gold_table(
        gold.DAILY_ORDER_VOLUME, DataFolder(spark, data_dir), lake, as_of
    )


def gold_product_sales(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, as_of: date = LAST_DAY
) -> DataFrame:
    """Publish and return order count, units and revenue per product in the trailing window."""
    data = DataFolder(spark, data_dir)
    sales = gold.product_sales(
        data.current("order_lines", "ProductId", "Quantity", "UnitPrice"),
        data.current("orders", "OrderDate"),
        scd.filter_sequenced(data.source("products"), PRODUCTS),
        as_of,
        sample_from=data.bronze("order_lines"),
    )
    table = (lake or Lake.scratch(spark)).gold(gold.PRODUCT_SALES.name)
    return table.replace(sales, comment=gold.PRODUCT_SALES.comment).read()


def gold_refresh_restatement(
    spark: SparkSession,
    data_dir: str,
    initial_as_of: date = LAST_MONTH - timedelta(days=1),
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Publish the daily volume from rows ingested by `initial_as_of`, refresh it from all rows, and compare the two."""
    lake = Lake.scratch(spark)
    initial_batch, incremental_batch = split_by_poll_time(
        DataFolder(spark, data_dir).bronze("orders"),
        [initial_as_of + timedelta(days=1)],
    )
    silver_tables = {"orders": lake.silver("orders", SPECS["orders"])}
    silver_tables["orders"].rebuild(initial_batch)
    initial_gold = refresh_gold(
        lake, gold.DAILY_ORDER_VOLUME, silver_tables, initial_as_of
    )
    silver_tables["orders"].upsert(incremental_batch)
    refreshed_gold = refresh_gold(lake, gold.DAILY_ORDER_VOLUME, silver_tables, as_of)
    return gold.restatements(initial_gold.read(), refreshed_gold.read())


def gold_daily_volume_backfill(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    days: Sequence[date] = month_ends(LAST_DAY.year),
) -> DataFrame:
    """Backfill the daily volume as it was known on each of `days`, overwriting only those partitions."""
    snapshots = daily_snapshots(
        DataFolder(spark, data_dir).bronze("orders"),
        ORDERS,
        days,
        ["OrderDate", "TotalAmount"],
    )
    volumes = gold.order_totals(
        snapshots.filter(gold.in_trailing_window("OrderDate", F.col("as_of"))),
        "as_of",
        "OrderDate",
    )
    table = (lake or Lake.scratch(spark)).gold("gold_daily_volume_by_as_of")
    comment = "The daily order volume as it was known on each as_of date."
    return table.replace_partitions(
        volumes, "as_of", sorted({day.isoformat() for day in days}), comment=comment
    ).read()


def _publish_gold_table(
    table: gold.GoldTable, data: DataFolder, lake: Lake | None, as_of: date | None
) -> DataFrame:
    lake = lake or Lake.scratch(data.spark)
    return refresh_gold(
        lake, table, data.build_silver(lake, table.inputs), as_of
    ).read()
