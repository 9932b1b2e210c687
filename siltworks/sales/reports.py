"""Reports on orders and customers.

Arguments named `orders`, `customers` and `lines` are current rows; those ending in `_changes` are bronze rows.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.dates import (
    MICROS_PER_HOUR,
    build_date_range,
    clock_time,
    end_of_day,
    micros_between,
    start_of_month,
)
from siltworks.operators import scd
from siltworks.operators.hierarchy import roll_up
from siltworks.operators.joins import lookup_join
from siltworks.operators.periods import state_transitions
from siltworks.operators.quantiles import exact_median
from siltworks.operators.scd import END_AT, POLLED_AT, START_AT
from siltworks.operators.temporal_joins import join_as_of, join_overlapping
from siltworks.sales.gold import TRAILING_DAYS, in_trailing_window, order_totals
from siltworks.sales.tables import CUSTOMERS, ORDERS

IN_PROGRESS = ("placed", "paid", "shipped")
MONEY_TOTAL = "decimal(28,2)"
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def top_customers(
    orders: DataFrame, customers: DataFrame, as_of: date | None, top_n: int
) -> DataFrame:
    """Return the top N customers per territory by trailing-window revenue, breaking ties by lowest customer ID."""
    totals = order_totals(
        orders.filter(in_trailing_window("OrderDate", as_of)), "CustomerId"
    ).dropna(subset=["revenue"])
    # The rank filter below lets Spark apply the top-N limit within each task before shuffling by territory.
    rank = F.row_number().over(
        Window.partitionBy("Territory").orderBy(F.desc("revenue"), "CustomerId")
    )
    ranked = totals.join(customers, "CustomerId").select(
        "CustomerId",
        "Territory",
        rank.alias("revenue_rank"),
        "CustomerName",
        "order_count",
        "revenue",
    )
    return ranked.filter(F.col("revenue_rank") <= top_n)


def dormant_customers(
    orders: DataFrame, customers: DataFrame, as_of: date | None
) -> DataFrame:
    """Return customers with no orders in the trailing window, including those who never ordered."""
    totals = orders.groupBy("CustomerId").agg(
        F.count("*").alias("order_count"),
        F.max("OrderDate").alias("last_order_date"),
        F.sum("TotalAmount").alias("lifetime_value"),
    )
    customer_totals = customers.select("CustomerId", "CustomerName").join(
        totals, "CustomerId", "left"
    )
    is_active = in_trailing_window("last_order_date", as_of).eqNullSafe(True)
    return customer_totals.filter(~is_active).fillna({"order_count": 0})


def trailing_activity(orders: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute the trailing-window order count, revenue and approximate distinct customer count for each day.

    Orders are pre-aggregated to one row and HLL sketch per date, so only those rows are exploded across windows.
    """
    daily_totals = (
        orders.filter(
            in_trailing_window("OrderDate", first_day)
            & (F.col("OrderDate") <= last_day)
        )
        .groupBy("OrderDate")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("TotalAmount").alias("revenue"),
            F.hll_sketch_agg("CustomerId", _SKETCH_BITS).alias("customers"),
        )
    )
    window_totals = (
        daily_totals.withColumn(
            "as_of",
            F.explode(F.sequence("OrderDate", F.date_add("OrderDate", TRAILING_DAYS))),
        )
        .groupBy("as_of")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )
    date_spine = build_date_range(orders.sparkSession, first_day, last_day, "as_of")
    return date_spine.join(window_totals, "as_of", "left").fillna(
        {"order_count": 0, "customers_estimate": 0}
    )


def segment_revenue(orders: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment at the end of the order date and their current segment."""
    # The joins only need one row per customer and day, and pre-aggregating removes key skew on this side.
    daily_totals = order_totals(
        orders.dropna(subset=["OrderDate"]), "CustomerId", "OrderDate"
    )
    with_segment = join_as_of(
        daily_totals,
        customer_changes,
        CUSTOMERS,
        end_of_day(F.col("OrderDate")),
        ["Segment"],
        daily_totals.limit(0),
    )
    current_segments = scd.current_state(
        customer_changes, CUSTOMERS, ["Segment"]
    ).withColumnRenamed("Segment", "segment_now")
    return (
        with_segment.withColumnRenamed("Segment", "segment_then")
        .join(current_segments, "CustomerId", "left")
        .groupBy(
            start_of_month(F.col("OrderDate")).alias("order_month"),
            "segment_then",
            "segment_now",
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )


def segment_migration(
    customer_changes: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Count customers and sum credit limit changes for each segment transition between two points in time."""
    changes = scd.prune_columns(customer_changes, CUSTOMERS, ["Segment", "CreditLimit"])
    changes = changes.filter(F.col(CUSTOMERS.sequence) <= clock_time(later))
    states = scd.states_at(
        changes, CUSTOMERS, {"earlier": clock_time(earlier), "later": clock_time(later)}
    )
    transitions = states.selectExpr(
        "earlier IS NULL AS is_new",
        "earlier.Segment AS from_segment",
        "later.Segment AS to_segment",
        "coalesce(later.CreditLimit, 0) - coalesce(earlier.CreditLimit, 0) AS credit_change",
    )
    return transitions.groupBy("is_new", "from_segment", "to_segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("credit_change").cast(MONEY_TOTAL).alias("credit_change"),
    )


def credit_timeline(order_changes: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Return the effective credit limit for each interval in which an order was in progress."""
    versions = scd.history(
        order_changes, ORDERS, ["CustomerId", "Status", "TotalAmount"]
    )
    in_progress = versions.filter(
        F.col("Status").isin(*IN_PROGRESS) & F.isnotnull("CustomerId")
    )
    intervals = join_overlapping(
        in_progress, customer_changes, CUSTOMERS, ["CreditLimit"]
    )
    return intervals.withColumnsRenamed(
        {START_AT: "valid_from", END_AT: "valid_to"}
    ).select(
        "OrderId",
        "valid_from",
        "valid_to",
        "CustomerId",
        "Status",
        "TotalAmount",
        "CreditLimit",
    )


def status_durations(order_changes: DataFrame) -> DataFrame:
    """Count each order status transition and compute the mean, median and max hours spent in the prior status."""
    durations = state_transitions(order_changes, ORDERS, "Status").select(
        F.col("from_state").alias("from_status"),
        F.col("to_state").alias("to_status"),
        micros_between(F.col("entered_at"), F.col("left_at")).alias("micros"),
    )
    group_columns = ["from_status", "to_status"]
    stats = exact_median(
        durations,
        group_columns,
        "micros",
        transitions=F.count("*"),
        mean=F.avg("micros"),
        max=F.max("micros"),
    )
    hour_columns = (
        (F.col(name) / MICROS_PER_HOUR).alias(f"{name}_hours")
        for name in ("mean", "median", "max")
    )
    return stats.select(*group_columns, "transitions", *hour_columns)


def family_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up member count, order count and order value over each account and all its descendants."""
    accounts = customers.select(
        "CustomerId", "ParentCustomerId", F.lit(1).alias("member_count")
    )
    account_totals = accounts.join(
        order_totals(orders, "CustomerId", amount="family_value"), "CustomerId", "left"
    )
    totals = roll_up(
        account_totals,
        "CustomerId",
        "ParentCustomerId",
        ["member_count", "order_count", "family_value"],
    )
    return totals.fillna({"order_count": 0}).withColumn(
        "family_value", F.col("family_value").cast(MONEY_TOTAL)
    )


def early_orders(order_changes: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Find customers whose record was ingested after their first order (`late`) or not at all (`missing`)."""
    by_customer = scd.filter_sequenced(customer_changes, CUSTOMERS).groupBy(
        "CustomerId"
    )
    first_seen = by_customer.agg(F.min(POLLED_AT).alias("customer_landed_at"))
    orders = (
        scd.filter_sequenced(order_changes, ORDERS)
        .select("CustomerId", "OrderId", POLLED_AT)
        .dropna()
    )
    early_arrivals = lookup_join(orders, first_seen, ["CustomerId"]).filter(
        f"coalesce(customer_landed_at > {POLLED_AT}, true)"
    )
    return early_arrivals.groupBy("CustomerId").agg(
        F.expr("IF(max(customer_landed_at) IS NULL, 'missing', 'late') AS finding"),
        F.count_distinct("OrderId").alias("early_orders"),
        F.min(POLLED_AT).alias("first_order_landed_at"),
        F.max("customer_landed_at").alias("customer_landed_at"),
    )


def find_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile orders with their lines, reporting mismatched totals, orders without lines and orphaned lines."""
    headers = orders.select("OrderId", "TotalAmount", F.lit(True).alias("has_order"))
    line_totals = lines.groupBy("OrderId").agg(
        F.sum(F.expr("Quantity * UnitPrice")).alias("line_total"),
        F.count("*").alias("line_count"),
    )
    finding_expr = """
        CASE WHEN has_order IS NULL THEN 'no_order'
             WHEN line_count IS NULL THEN 'no_lines'
             WHEN TotalAmount IS DISTINCT FROM line_total THEN 'mismatch' END AS finding
    """
    reconciliation = headers.join(line_totals, "OrderId", "full").selectExpr(
        "OrderId",
        finding_expr,
        "TotalAmount",
        "line_total",
        "coalesce(line_count, 0) AS line_count",
    )
    return reconciliation.dropna(subset=["finding"])
