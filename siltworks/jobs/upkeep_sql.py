"""Reference SQL for the expected results of the bronze maintenance jobs."""

BRONZE_COMPACTION = """
    SELECT * EXCLUDE (polled_at), count(*) AS copies,
           min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
    FROM bronze_customers GROUP BY ALL
"""

BRONZE_RETENTION = """
    WITH judged AS (
        SELECT polled_at, polled_at < TIMESTAMP '2024-10-02' AND EXISTS (
            FROM bronze_orders newer WHERE newer.OrderId = b.OrderId AND newer.ModifiedDate > b.ModifiedDate) AS expires
        FROM bronze_orders b)
    SELECT date_trunc('month', polled_at)::DATE AS poll_month, count(*) AS rows_before,
           count(*) FILTER (expires) AS rows_expired, count(*) FILTER (NOT expires) AS rows_kept
    FROM judged GROUP BY 1
"""

UNSEQUENCED_ROWS_QUARANTINE = """
    SELECT OrderId, CustomerId, OrderDate, TotalAmount, Status, polled_at,
           OrderId IN (SELECT OrderId FROM bronze_orders WHERE ModifiedDate IS NOT NULL) AS order_in_silver
    FROM bronze_orders WHERE ModifiedDate IS NULL
"""
