"""Fictional shop customers and orders for tests, small enough to verify the expected results by hand."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.dates import clock_time
from siltworks.operators.scd import POLLED_AT
from siltworks.runtime import create_small_dataframe
from siltworks.tables.lake import Lake

AS_OF = date(2024, 4, 10)
FIRST_DAY_IN_WINDOW = date(2024, 1, 11)
DAY_BEFORE_WINDOW = date(2024, 1, 10)

SCHEMAS = {
    "customers": "CustomerId bigint, CustomerName string, ModifiedDate timestamp_ntz",
    "orders": """
        OrderId bigint, CustomerId bigint, OrderDate date, TotalAmount decimal(18,2), Status string,
        ModifiedDate timestamp_ntz""",
    "order_lines": """
        OrderId bigint, LineNumber int, ProductId bigint, Quantity int, UnitPrice decimal(18,2), RowVersion binary""",
    "products": "ProductId bigint, ProductName string, Category string, ModifiedDate timestamp_ntz",
}


def april(day: int) -> datetime:
    return datetime(2024, 4, day)


def order(
    order_id: int,
    customer_id: int | None,
    order_date: date | None,
    amount: int | None,
    modified: int | None,
) -> tuple:
    return (
        order_id,
        customer_id,
        order_date,
        amount and Decimal(amount),
        "placed",
        modified and april(modified),
    )


# Three loads per table. Customer 1 has a late-arriving version, 2 has a duplicate followed by a row that loses the
# tie-break, and 3 changes only its ModifiedDate.
CUSTOMER_LOADS = [
    [(1, "Acme", april(1)), (2, "Birch", april(1)), (3, "Cedar", april(1))],
    [(1, "Acme Ltd", april(3)), (2, "Birch", april(1)), (3, "Cedar", april(3))],
    [(1, "Acme Co", april(2)), (2, "Alder", april(1))],
]
# Order 10 is updated and then receives a stale row, 15 moves to another customer, and 16 has a null sequence value.
ORDER_LOADS = [
    [
        order(10, 1, DAY_BEFORE_WINDOW, 100, modified=1),
        order(11, 1, FIRST_DAY_IN_WINDOW, 50, modified=1),
        order(12, 2, date(2024, 4, 1), None, modified=1),
        order(13, 9, FIRST_DAY_IN_WINDOW, 7, modified=1),
    ],
    [
        order(10, 1, DAY_BEFORE_WINDOW, 120, modified=3),
        order(14, None, date(2024, 4, 11), 3, modified=3),
        order(15, 2, None, 1, modified=3),
    ],
    [
        order(10, 1, DAY_BEFORE_WINDOW, 110, modified=2),
        order(15, 1, None, 1, modified=4),
        order(16, 1, None, 5, None),
    ],
]

CUSTOMER_HISTORY = [
    (1, "Acme", april(1), april(1), april(2)),
    (1, "Acme Co", april(2), april(2), april(3)),
    (1, "Acme Ltd", april(3), april(3), None),
    (2, "Birch", april(1), april(1), None),
    (3, "Cedar", april(1), april(1), april(3)),
    (3, "Cedar", april(3), april(3), None),
]
CURRENT_ORDERS = [*ORDER_LOADS[0][1:], *ORDER_LOADS[1][:2], ORDER_LOADS[2][1]]
CUSTOMER_SUMMARY = [
    (1, "Acme Ltd", 3, 171),
    (2, "Birch", 1, None),
    (9, None, 1, 7),
    (None, None, 1, 3),
]
DAILY_VOLUME = [
    (FIRST_DAY_IN_WINDOW, 2, 57),
    (date(2024, 4, 1), 1, None),
    (date(2024, 4, 11), 1, 3),
]


def table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[table_name]).coalesce(1)


def append_to_bronze(
    lake: Lake, table_name: str, rows: list[tuple], polled_on: int = 5
) -> None:
    lake.bronze(table_name).append(
        table(lake.spark, table_name, rows).withColumn(
            POLLED_AT, clock_time(april(polled_on))
        )
    )


def write_source_export(
    spark: SparkSession, export_dir: object, table_name: str, rows: list[tuple]
) -> None:
    """Overwrite the source table's Parquet export in `export_dir` with `rows`."""
    table(spark, table_name, rows).write.parquet(
        f"{export_dir}/source_{table_name}.parquet", mode="overwrite"
    )
