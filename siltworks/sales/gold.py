"""Published gold-layer aggregates. Inputs are current rows, one per key."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.operators.joins import lookup_join
from siltworks.tables.silver import SilverTable

TRAILING_DAYS = 90


def in_trailing_window(
    date_column: str, as_of: date | Column | None = None, days: int = TRAILING_DAYS
) -> Column:
    """Match dates at most `days` before `as_of` (default: today). Later dates are included; nulls are excluded."""
    return F.col(date_column) >= F.date_sub(
        F.current_date() if as_of is None else F.lit(as_of), days
    )


def order_totals(
    orders: DataFrame, *group_cols: str | Column, amount: str = "revenue"
) -> DataFrame:
    """Return the `order_count` and total amount per group. The total is null if all amounts are null."""
    return orders.groupBy(*group_cols).agg(
        F.count("OrderId").alias("order_count"), F.sum("TotalAmount").alias(amount)
    )


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Return the order count and lifetime value per customer ID, including the null ID."""
    return order_totals(orders, "CustomerId", amount="lifetime_value")


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count and lifetime value per customer with orders. Unmatched and null IDs get a null name.

    Aggregating before the join leaves one row per customer, so customers with many orders cannot skew it.
    """
    joined = customer_order_totals(orders).join(
        customers.select("CustomerId", "CustomerName"), "CustomerId", "left"
    )
    return joined.select("CustomerId", "CustomerName", "order_count", "lifetime_value")


def daily_order_volume(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the order count and revenue for each day with orders in the trailing window."""
    return order_totals(
        orders.filter(in_trailing_window("OrderDate", as_of)), "OrderDate"
    )


def product_sales(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: date | None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Aggregate order lines into order count, units and revenue per product, for orders in the trailing window."""
    recent_orders = orders.filter(in_trailing_window("OrderDate", as_of)).select(
        "OrderId"
    )
    sales = (
        lookup_join(lines, recent_orders, ["OrderId"], "inner", sample_from)
        .groupBy("ProductId")
        .agg(
            F.count_distinct("OrderId").alias("order_count"),
            F.sum("Quantity").alias("units"),
            F.sum(F.expr("Quantity * UnitPrice")).alias("revenue"),
        )
    )
    joined = sales.join(products, "ProductId", "left")
    return joined.select(
        "ProductId", "ProductName", "Category", "order_count", "units", "revenue"
    )


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of the daily order volume, labelling each day as added, dropped, same or restated."""
    before = old.selectExpr(
        "OrderDate", "order_count AS old_count", "revenue AS old_revenue"
    )
    after = new.selectExpr(
        "OrderDate", "order_count AS new_count", "revenue AS new_revenue"
    )
    outcome_sql = """
        CASE WHEN old_count IS NULL THEN 'added'
             WHEN new_count IS NULL THEN 'dropped'
             WHEN old_count = new_count AND old_revenue <=> new_revenue THEN 'same'
             ELSE 'restated' END
    """
    return before.join(after, "OrderDate", "full").withColumn(
        "outcome", F.expr(outcome_sql)
    )


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table. A transform run overwrites it only if all of its silver `inputs` ran."""

    name: str
    comment: str
    inputs: tuple[str, ...]
    build: Callable[[Mapping[str, SilverTable], date | None], DataFrame]
    # Whether the output depends on the as-of date.
    has_window: bool = True


CUSTOMER_ORDER_SUMMARY = GoldTable(
    name="gold_customer_order_summary",
    comment="How many orders each customer has placed and what they are worth, under the customer's current name.",
    inputs=("orders", "customers"),
    build=lambda silver, _: customer_order_summary(
        silver["orders"].current(), silver["customers"].current(per=("CustomerId",))
    ),
    has_window=False,
)
DAILY_ORDER_VOLUME = GoldTable(
    name="gold_daily_order_volume",
    comment=f"Orders and revenue for each order date from {TRAILING_DAYS} days before the refresh on.",
    inputs=("orders",),
    build=lambda silver, as_of: daily_order_volume(silver["orders"].current(), as_of),
)
PRODUCT_SALES = GoldTable(
    name="gold_product_sales",
    comment=f"Orders, units and revenue of each product from {TRAILING_DAYS} days before the refresh on.",
    inputs=("order_lines", "orders", "products"),
    build=lambda silver, as_of: product_sales(
        silver["order_lines"].current(),
        silver["orders"].current(per=("OrderId",)),
        silver["products"].current(per=("ProductId",)),
        as_of,
    ),
)
# The gold tables refreshed by default, and the registry of all available gold tables.
GOLD_TABLES = (CUSTOMER_ORDER_SUMMARY, DAILY_ORDER_VOLUME)
GOLD_TABLES_BY_NAME = {table.name: table for table in (*GOLD_TABLES, PRODUCT_SALES)}
