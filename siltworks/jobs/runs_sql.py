"""Reference SQL queries for the expected results of the end-to-end pipeline runs.

Assumes the control table assigns each table its standard primary key and driving column.
"""

from siltworks.jobs.control_sql import DEPLOYED_ENTRIES
from siltworks.jobs.data_sql import (
    TABLE_LAYOUTS,
    bronze_after_poll_sql,
    current,
    customer_summary_sql,
    daily_volume_sql,
    polled_rows_sql,
    versions,
)

RUNNABLE_DESTINATIONS = """(
    SELECT destination_table, min(scd_type) AS scd_type FROM ingestion_control WHERE enabled GROUP BY ALL
    HAVING count(DISTINCT (scd_type, primary_keys, driving_column)) = 1
       AND min(scd_type) IN (1, 2) AND min(len(primary_keys)) > 0)"""
_ORDERS_RUNNABLE = (
    f"'orders' IN (SELECT destination_table FROM {RUNNABLE_DESTINATIONS})"
)
ORDERS_AND_CUSTOMERS_RUNNABLE = f"{_ORDERS_RUNNABLE} AND 'customers' IN (SELECT destination_table FROM {RUNNABLE_DESTINATIONS})"

_SUMMARY_AFTER_POLL = customer_summary_sql(
    current("orders", bronze_after_poll_sql("orders")),
    current("customers", bronze_after_poll_sql("customers")),
)
DAILY_REFRESH = (
    f"SELECT * FROM ({_SUMMARY_AFTER_POLL}) WHERE {ORDERS_AND_CUSTOMERS_RUNNABLE}"
)

INITIAL_FULL_LOAD = daily_volume_sql(
    "(SELECT * FROM source_orders WHERE ModifiedDate IS NOT NULL)", "2024-10-08"
)

_POLL_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{TABLE_LAYOUTS[table][1]}', count(*), (SELECT count(*) FROM bronze_{table}) FROM {polled_rows_sql(table)}"
    for table in ("customers", "orders", "order_lines")
)
INGESTION_RUN = f"""
    WITH sources(name, sequence, landing, landed_before) AS (
        {_POLL_ROW_COUNTS} UNION ALL SELECT 'products', 'ModifiedDate', count(ModifiedDate), 0 FROM source_products),
    listed AS (
        SELECT destination_table, landing, landed_before,
               CASE WHEN name IS NULL THEN 'no_source'
                    WHEN bool_and(driving_column IS NOT DISTINCT FROM sequence) THEN 'polled'
                    ELSE 'bad_cursor' END AS status
        FROM {DEPLOYED_ENTRIES} LEFT JOIN sources ON name = destination_table
        WHERE destination_table IS NOT NULL GROUP BY destination_table, name, landing, landed_before)
    SELECT destination_table, status, if(status = 'polled', landing, NULL) AS rows_landed,
           if(status = 'polled', landing + landed_before, NULL) AS bronze_rows
    FROM listed
"""

_SILVER_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', count(*), (SELECT count(*) FROM {versions(table)}) FROM {current(table)}"
    for table in TABLE_LAYOUTS
)
TRANSFORM_RUN = f"""
    WITH sizes(destination_table, key_count, version_count) AS ({_SILVER_ROW_COUNTS})
    SELECT 'silver_' || destination_table AS table_name, if(scd_type = 2, version_count, key_count) AS row_count,
           if(scd_type = 2, key_count, NULL) AS open_rows
    FROM sizes JOIN {RUNNABLE_DESTINATIONS} USING (destination_table)
    UNION ALL
    SELECT 'gold_daily_order_volume', (SELECT count(*) FROM ({daily_volume_sql(current("orders"), "2024-10-02")})), NULL
    WHERE {_ORDERS_RUNNABLE}
    UNION ALL
    SELECT 'gold_customer_order_summary', (SELECT count(DISTINCT [CustomerId]) FROM {current("orders")}), NULL
    WHERE {ORDERS_AND_CUSTOMERS_RUNNABLE}
"""
