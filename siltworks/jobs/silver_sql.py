"""Reference SQL queries for the expected results of the batch silver jobs."""

from siltworks.jobs.data_sql import (
    current,
    history,
    landed_before,
    rows_equal_sql,
    versions,
)

CHANGE_DEDUP = f"""
    SELECT v.*, landed_rows FROM {versions("orders")} v
    JOIN (SELECT OrderId, ModifiedDate, count(*) AS landed_rows FROM bronze_orders GROUP BY ALL)
    USING (OrderId, ModifiedDate)
"""

SCD1_CURRENT_STATE = f"SELECT * FROM {current('customers')}"

SCD2_HISTORY = f"SELECT * FROM {history('customers')}"

SCD2_CURRENT_ROWS = f"SELECT * FROM {current('balances')}"

SCD2_ROWVERSION_HISTORY = f"""
    SELECT * EXCLUDE (RowVersion) REPLACE (hex(__START_AT) AS __START_AT, hex(__END_AT) AS __END_AT)
    FROM {history("order_lines")}
"""

SCD1_INCREMENTAL_UPSERT = f"""
    WITH batch AS (SELECT OrderId FROM bronze_orders WHERE polled_at >= '2024-12-01' AND ModifiedDate IS NOT NULL)
    SELECT merged.*,
           CASE WHEN target.OrderId IS NULL THEN 'inserted'
                WHEN merged.OrderId NOT IN (FROM batch) THEN 'untouched'
                WHEN {rows_equal_sql("orders", "merged", "target")} THEN 'ignored'
                ELSE 'updated' END AS action
    FROM {current("orders")} merged
    LEFT JOIN {current("orders", landed_before("orders", "2024-12-01"))} target ON target.OrderId = merged.OrderId
"""

SCD2_INCREMENTAL_MERGE = f"""
    SELECT merged.*,
           CASE WHEN target.CustomerId IS NULL THEN 'inserted'
                WHEN NOT {rows_equal_sql("customers", "merged", "target")} THEN 'replaced'
                WHEN merged.__END_AT IS DISTINCT FROM target.__END_AT THEN 'shortened'
                ELSE 'unchanged' END AS action
    FROM {history("customers")} merged
    LEFT JOIN {history("customers", landed_before("customers", "2024-12-01"))} target
    ON target.CustomerId = merged.CustomerId AND target.__START_AT = merged.__START_AT
"""

SCD1_SNAPSHOT_RESYNC = f"""
    WITH silver AS {current("order_lines")}
    SELECT s.* EXCLUDE (RowVersion), if(t.OrderId IS NULL, 'insert', 'update') AS action
    FROM source_order_lines s LEFT JOIN silver t ON t.OrderId = s.OrderId AND t.LineNumber = s.LineNumber
    WHERE NOT {rows_equal_sql("order_lines", "s", "t")}
    UNION ALL
    SELECT * EXCLUDE (RowVersion), 'delete' FROM silver ANTI JOIN source_order_lines USING (OrderId, LineNumber)
"""

SCD2_CLOSE_DELETED_KEYS = f"""
    SELECT CustomerId, CustomerName, __START_AT,
           if(closed_by_delete, greatest(__START_AT, TIMESTAMP '2025-01-06 06:00:00'), __END_AT) AS __END_AT,
           closed_by_delete
    FROM (SELECT *, __END_AT IS NULL AND CustomerId NOT IN (SELECT CustomerId FROM source_customers) AS closed_by_delete
          FROM {history("customers")})
"""
