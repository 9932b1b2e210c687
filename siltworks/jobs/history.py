"""Jobs that query version history: as-of reads and joins, audit logs, durations and change feeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.dates import clock_time, end_of_day
from siltworks.jobs.data import FIRST_DAY, LAST_DAY, MID_YEAR, DataFolder
from siltworks.operators import periods, scd
from siltworks.operators.bitemporal import bitemporal_history
from siltworks.operators.scd import POLLED_AT
from siltworks.operators.temporal_joins import join_as_of
from siltworks.plans.change_feed import extend_change_feed
from siltworks.sales import reports
from siltworks.sales.tables import CUSTOMERS, ORDERS
from siltworks.tables.lake import Lake


def customers_as_of(
    spark: SparkSession, data_dir: str, instant: date | datetime = MID_YEAR
) -> DataFrame:
    """Return a point-in-time snapshot of customers at `instant`, including each version's end time."""
    return scd.state_at(
        DataFolder(spark, data_dir).bronze("customers"), CUSTOMERS, clock_time(instant)
    )


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every current order to the customer version in effect at the end of the order date."""
    data = DataFolder(spark, data_dir)
    return join_as_of(
        data.current("orders", "CustomerId", "OrderDate", "TotalAmount"),
        data.bronze("customers"),
        CUSTOMERS,
        at=end_of_day(F.col("OrderDate")),
        columns=["CustomerName", "Segment", "CreditLimit"],
        sample_from=data.bronze("orders"),
    )


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit log of customer changes, with the change time and the old and new values."""
    return periods.column_changes(
        DataFolder(spark, data_dir).bronze("customers"), CUSTOMERS
    )


def scd2_tracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer history that starts a new version only when segment or territory changes."""
    changes = DataFolder(spark, data_dir).bronze("customers")
    return periods.tracked_history(
        changes, CUSTOMERS, ["Segment", "Territory"], ["CustomerName", "CreditLimit"]
    )


def customer_bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name and credit limit history as known after each poll, so that past reports can be reproduced."""
    changes = DataFolder(spark, data_dir).bronze("customers")
    return bitemporal_history(changes, CUSTOMERS, ["CustomerName", "CreditLimit"])


def order_customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective credit limit for each interval in which an order was in progress."""
    data = DataFolder(spark, data_dir)
    return reports.credit_timeline(data.bronze("orders"), data.bronze("customers"))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time orders spend in each status before transitioning to the next."""
    return reports.status_durations(DataFolder(spark, data_dir).bronze("orders"))


def order_status_daily_stock(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute the order count and total amount per status at the end of each day."""
    versions = scd.history(
        DataFolder(spark, data_dir).bronze("orders"), ORDERS, ["Status", "TotalAmount"]
    )
    daily_totals = periods.daily_state_totals(
        versions, "Status", "TotalAmount", first_day, last_day
    )
    total_expr = f"CAST(total AS {reports.MONEY_TOTAL}) AS total_amount"
    return daily_totals.selectExpr(
        "day AS stock_date", "Status", "row_count AS order_count", total_expr
    )


def customer_segment_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2024, 4, 1),
    later: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Report customer segment transitions and credit limit changes between two points in time."""
    return reports.segment_migration(
        DataFolder(spark, data_dir).bronze("customers"), earlier, later
    )


def segment_revenue_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment at order time and by their current segment."""
    data = DataFolder(spark, data_dir)
    orders = data.current("orders", "CustomerId", "OrderDate", "TotalAmount")
    return reports.segment_revenue(orders, data.bronze("customers"))


def silver_change_feed(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the inserts and updates that each poll made to current orders, with before and after values.

    The feed is append-only: subsequent runs read only unprocessed polls and append their changes.
    """
    output_columns = [
        *(
            "OrderId",
            POLLED_AT,
            "change_type",
            "ModifiedDate",
            "CustomerId",
            "OrderDate",
            "TotalAmount",
        ),
        "replaced.CustomerId AS old_customer_id",
        "replaced.OrderDate AS old_order_date",
        "replaced.TotalAmount AS old_total_amount",
    ]
    feed = (lake or Lake.scratch(spark)).derived("order_change_feed")
    return extend_change_feed(
        feed, DataFolder(spark, data_dir).bronze("orders"), ORDERS, output_columns
    ).read_public()
