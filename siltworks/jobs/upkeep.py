"""Bronze maintenance jobs. Each writes a new table, because streams would read rewritten bronze files as new rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.dates import clock_time, start_of_month
from siltworks.jobs.data import LAST_DAY, DataFolder
from siltworks.operators import scd
from siltworks.operators.joins import lookup_join, semi_join
from siltworks.operators.scd import POLLED_AT
from siltworks.operators.upkeep import collapse_duplicates, apply_retention
from siltworks.sales.tables import ORDERS
from siltworks.tables.lake import Lake


def bronze_compaction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate bronze customer rows that were polled more than once, then write and return the result."""
    compacted = collapse_duplicates(DataFolder(spark, data_dir).bronze("customers"))
    return (
        (lake or Lake.scratch(spark))
        .derived("compacted_customers")
        .replace(compacted)
        .read()
    )


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = LAST_DAY,
    days: int = 90,
) -> DataFrame:
    """Copy bronze orders without superseded rows past retention; return expired and retained counts per poll month."""
    bronze = DataFolder(spark, data_dir).bronze("orders")
    retained = apply_retention(bronze, ORDERS, clock_time(as_of - timedelta(days=days)))
    snapshot = (
        (lake or Lake.scratch(spark)).derived("retained_orders").replace(retained)
    )

    def count_by_month(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(start_of_month(F.col(POLLED_AT)).alias("poll_month")).agg(
            F.count("*").alias(count_column)
        )

    monthly_counts = count_by_month(bronze, "rows_before").join(
        count_by_month(snapshot.read(), "rows_kept"), "poll_month", "left"
    )
    expired_expr = "rows_before - rows_kept AS rows_expired"
    return monthly_counts.fillna(0).selectExpr(
        "poll_month", "rows_before", expired_expr, "rows_kept"
    )


def unsequenced_rows_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine and return order rows with a null sequence value, flagging whether each order exists in silver."""
    bronze = DataFolder(spark, data_dir).bronze("orders")
    snapshot = (
        (lake or Lake.scratch(spark))
        .derived("quarantined_orders")
        .replace(scd.unsequenced(bronze, ORDERS))
    )
    quarantined = snapshot.read().select(
        "OrderId", "CustomerId", "OrderDate", "TotalAmount", "Status", POLLED_AT
    )
    valid_order_ids = scd.filter_sequenced(bronze, ORDERS).select("OrderId").distinct()
    matched_order_ids = semi_join(
        valid_order_ids, quarantined.select("OrderId"), nulls_match=False
    )
    flags = matched_order_ids.withColumn("order_in_silver", F.lit(True))
    return lookup_join(
        quarantined, flags, ["OrderId"], row_count=snapshot.row_count
    ).fillna({"order_in_silver": False})
