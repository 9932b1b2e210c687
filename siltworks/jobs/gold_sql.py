"""Expected results of the gold jobs."""

from siltworks.jobs.data_sql import (
    current,
    customer_summary_sql,
    daily_volume_sql,
    landed_before,
    latest_first_order_sql,
)

GOLD_CUSTOMER_ORDER_SUMMARY = customer_summary_sql(
    current("orders"), current("customers")
)

GOLD_DAILY_ORDER_VOLUME = daily_volume_sql(current("orders"), "2024-10-02")

GOLD_PRODUCT_SALES = f"""
    SELECT l.ProductId, ProductName, Category, count(DISTINCT OrderId) AS order_count, sum(Quantity)::BIGINT AS units,
           sum(Quantity * UnitPrice::DECIMAL(28, 2)) AS revenue
    FROM {current("order_lines")} l JOIN {current("orders")} o USING (OrderId)
    LEFT JOIN source_products p ON p.ProductId = l.ProductId AND p.ModifiedDate IS NOT NULL
    WHERE OrderDate >= DATE '2024-10-02' GROUP BY ALL
"""

GOLD_REFRESH_RESTATEMENT = f"""
    SELECT OrderDate, earlier.order_count AS old_count, earlier.revenue AS old_revenue,
           later.order_count AS new_count, later.revenue AS new_revenue,
           CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'dropped'
                WHEN old_count = new_count AND old_revenue IS NOT DISTINCT FROM new_revenue THEN 'same'
                ELSE 'restated' END AS outcome
    FROM ({daily_volume_sql(current("orders", landed_before("orders", "2024-12-01")), "2024-09-01")}) earlier
    FULL JOIN ({GOLD_DAILY_ORDER_VOLUME}) later USING (OrderDate)
"""

GOLD_DAILY_VOLUME_BACKFILL = f"""
    WITH days AS (SELECT last_day(make_date(2024, month, 1)) AS as_of FROM range(1, 13) months(month)),
    known AS (
        SELECT * FROM days JOIN bronze_orders ON polled_at::DATE <= as_of WHERE ModifiedDate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY as_of, OrderId ORDER BY {latest_first_order_sql("orders")}) = 1)
    SELECT as_of, OrderDate, count(*) AS order_count, sum(TotalAmount) AS revenue
    FROM known WHERE OrderDate >= as_of - 90 GROUP BY ALL
"""
