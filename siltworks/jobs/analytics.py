"""Reports and models on current orders and customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.jobs.data import FIRST_DAY, LAST_DAY, DataFolder
from siltworks.operators.hierarchy import find_roots
from siltworks.operators.joins import lookup_join
from siltworks.sales import gold, models, reports


def trailing_days_filter(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_DAY,
    days: int = gold.TRAILING_DAYS,
) -> DataFrame:
    """Return the current orders that feed the daily volume: those dated on or after `as_of` minus `days`."""
    return (
        DataFolder(spark, data_dir)
        .current("orders")
        .filter(gold.in_trailing_window("OrderDate", as_of, days))
    )


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and lifetime value per customer ID, without the gold summary's customer join."""
    return gold.customer_order_totals(_read_current_orders(DataFolder(spark, data_dir)))


def orders_with_current_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every current order with its customer's current name, segment and territory."""
    data = DataFolder(spark, data_dir)
    customers = data.current("customers", "CustomerName", "Segment", "Territory")
    customer_lookup = customers.select(F.lit(True).alias("customer_found"), "*")
    joined = lookup_join(
        _read_current_orders(data),
        customer_lookup,
        ["CustomerId"],
        sample_from=data.bronze("orders"),
    )
    return joined.fillna({"customer_found": False})


def top_customers_trailing(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY, per_territory: int = 10
) -> DataFrame:
    """Return each territory's top customers by revenue in the trailing window."""
    data = DataFolder(spark, data_dir)
    customers = data.current("customers", "CustomerName", "Territory")
    return reports.top_customers(
        _read_current_orders(data), customers, as_of, per_territory
    )


def dormant_customers(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Return the current customers with no orders in the trailing window."""
    data = DataFolder(spark, data_dir)
    return reports.dormant_customers(
        _read_current_orders(data), data.current("customers", "CustomerName"), as_of
    )


def trailing_active_customers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute order count, revenue and approximate distinct customers for the trailing window ending on each day."""
    return reports.trailing_activity(
        _read_current_orders(DataFolder(spark, data_dir)), first_day, last_day
    )


def account_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current customer's root account and depth, flagging parent chains that reach a cycle."""
    customers = DataFolder(spark, data_dir).current("customers", "ParentCustomerId")
    return find_roots(customers, "CustomerId", "ParentCustomerId")


def account_hierarchy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up member count, order count and order value over each account and its descendants."""
    data = DataFolder(spark, data_dir)
    return reports.family_totals(
        _read_current_orders(data), data.current("customers", "ParentCustomerId")
    )


def daily_order_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2023, 10, 1),
    train_end: date = date(2024, 11, 30),
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily order counts for the `horizon_days` days after `train_end`."""
    orders = DataFolder(spark, data_dir).current("orders", "OrderDate")
    return models.forecast_daily_orders(orders, train_start, train_end, horizon_days)


def repeat_order_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Return each customer's predicted probability of reordering within the horizon, and the actual outcome."""
    orders = DataFolder(spark, data_dir).current("orders", "CustomerId", "OrderDate")
    return models.repeat_order_scores(orders, cutoff, horizon_days)


def customer_value_clusters(
    spark: SparkSession, data_dir: str, num_tiers: int = 5
) -> DataFrame:
    """Cluster customers with orders into tiers by order count and lifetime value."""
    return models.value_tiers(
        _read_current_orders(DataFolder(spark, data_dir)), num_tiers
    )


def _read_current_orders(data: DataFolder) -> DataFrame:
    return data.current("orders", "CustomerId", "OrderDate", "TotalAmount")
