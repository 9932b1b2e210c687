"""Reference SQL queries for the streaming jobs.

Regardless of micro-batch boundaries, results must match a single batch over all rows.
"""

from siltworks.jobs.data_sql import (
    TABLE_LAYOUTS,
    current,
    customer_summary_sql,
    daily_volume_sql,
    history,
    versions,
)

SILVER_CUSTOMERS_STREAM = f"SELECT * FROM {history('customers')}"

SILVER_ORDERS_STREAM = f"SELECT * FROM {current('orders')}"

SCD1_COMPOSITE_KEY = (
    f"SELECT * REPLACE (hex(RowVersion) AS RowVersion) FROM {current('order_lines')}"
)

SCD2_COUNTER_HISTORY = f"SELECT * FROM {history('balances')}"

LOAD_NUMBER = "CASE WHEN polled_at < '2024-07-01' THEN 1 WHEN polled_at < '2024-12-01' THEN 2 ELSE 3 END"

CHECKPOINTED_RESUME = " UNION ALL ".join(f"""
    SELECT {run} AS run_no, count(*) FILTER ({LOAD_NUMBER} = {run}) AS rows_read,
           count(DISTINCT OrderId) FILTER ({LOAD_NUMBER} = {run}) AS orders_read,
           count(DISTINCT OrderId) FILTER ({LOAD_NUMBER} <= {run} AND ModifiedDate IS NOT NULL) AS silver_rows
    FROM bronze_orders""" for run in (1, 2, 3, 4))

_BRONZE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', count(*), count(DISTINCT polled_at) FROM bronze_{table}"
    for table in TABLE_LAYOUTS
)
RAW_STREAM_VIEWS = f"""
    WITH archives(name, rows_streamed, polls) AS ({_BRONZE_ROW_COUNTS})
    SELECT DISTINCT 'raw_' || destination_table AS view_name, name IS NOT NULL AS has_bronze, rows_streamed, polls
    FROM ingestion_control LEFT JOIN archives ON name = destination_table WHERE enabled
"""

GOLD_CUSTOMER_SUMMARY_STREAM = customer_summary_sql(
    current("orders"), current("customers")
)

GOLD_DAILY_VOLUME_STREAM = daily_volume_sql(current("orders"), "2024-10-02")

ORDER_LINES_JOINED_STREAM = f"""
    SELECT l.* EXCLUDE (RowVersion), o.OrderId IS NOT NULL AS has_order, CustomerId, OrderDate, Status
    FROM {current("order_lines")} l LEFT JOIN {current("orders")} o ON o.OrderId = l.OrderId
"""

REPEAT_FILTER_STREAM = "SELECT DISTINCT * EXCLUDE (polled_at) FROM bronze_balances"

ORDER_CHANGES_ENRICHED_STREAM = f"""
    SELECT OrderId, o.CustomerId, TotalAmount, o.ModifiedDate, Segment, CreditLimit, c.ModifiedDate AS version_start
    FROM bronze_orders o ASOF LEFT JOIN {versions("customers")} c
    ON o.CustomerId = c.CustomerId AND o.ModifiedDate >= c.ModifiedDate
"""

CHANGE_RATE_STREAM = """
    SELECT date_trunc('hour', ModifiedDate) AS hour_start, count(*) AS landed_rows,
           count(DISTINCT (OrderId, ModifiedDate)) AS changes,
           min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
    FROM bronze_orders WHERE ModifiedDate IS NOT NULL GROUP BY 1
"""
