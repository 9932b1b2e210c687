"""Expected results of the correction jobs, assuming the control table sets the default keys and driving columns."""

from siltworks.jobs.data_sql import (
    TABLE_LAYOUTS,
    current,
    customer_summary_sql,
    history,
    rows_equal_sql,
    source_columns,
)
from siltworks.jobs.runs_sql import ORDERS_AND_CUSTOMERS_RUNNABLE, RUNNABLE_DESTINATIONS

_NOT_ROLLED_BACK = "polled_at::DATE <> DATE '2024-12-09'"


def _repaired_table_sql(table: str) -> str:
    keys, sequence_col, _ = TABLE_LAYOUTS[table]
    return f"""(
        SELECT {source_columns(table)} FROM source_{table} WHERE {sequence_col} IS NOT NULL
        UNION ALL
        SELECT * FROM {current(table)} silver
        SEMI JOIN (FROM source_{table} WHERE {sequence_col} IS NULL) unsequenced USING ({", ".join(keys)}))"""


def _change_counts_sql(
    table_name: str, before: str, after: str, keys: list[str], unchanged_condition: str
) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) FILTER (b.found IS NULL) AS inserted,
               count(*) FILTER (a.found AND b.found AND NOT {unchanged_condition}) AS updated,
               count(*) FILTER (a.found IS NULL) AS deleted, count(a.found) AS current_rows
        FROM (SELECT *, true AS found FROM {before}) b FULL JOIN (SELECT *, true AS found FROM {after}) a
        ON {" AND ".join(f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in keys)}"""


_SILVER_CHANGES = " UNION ALL ".join(
    _change_counts_sql(
        f"silver_{table}",
        current(table),
        _repaired_table_sql(table),
        TABLE_LAYOUTS[table][0],
        rows_equal_sql(table, "a", "b"),
    )
    for table in ("customers", "orders", "order_lines")
)
_SUMMARY_COLUMNS = ("CustomerName", "order_count", "lifetime_value")
_SUMMARY_CHANGES = _change_counts_sql(
    "gold_customer_order_summary",
    f"({customer_summary_sql(current('orders'), current('customers'))})",
    f"({customer_summary_sql(_repaired_table_sql('orders'), _repaired_table_sql('customers'))})",
    ["CustomerId"],
    "("
    + " AND ".join(
        f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in _SUMMARY_COLUMNS
    )
    + ")",
)
SILVER_REPAIR_RUN = f"""
    SELECT * FROM (
        {_SILVER_CHANGES}
        UNION ALL SELECT 'silver_products', count(ModifiedDate), 0, 0, count(ModifiedDate) FROM source_products)
    WHERE table_name IN (SELECT 'silver_' || destination_table FROM {RUNNABLE_DESTINATIONS})
    UNION ALL SELECT * FROM ({_SUMMARY_CHANGES}) WHERE {ORDERS_AND_CUSTOMERS_RUNNABLE}
"""

POLL_ROLLBACK_RUN = f"""
    SELECT * FROM (
        SELECT 'silver_customers' AS table_name, b.CustomerId AS key_value, b.ModifiedDate,
               CASE WHEN a.CustomerId IS NULL THEN 'removed' WHEN NOT {rows_equal_sql("customers", "a", "b")} THEN 'reverted'
                    WHEN a.__END_AT IS DISTINCT FROM b.__END_AT THEN 'extended' END AS action,
               a.ModifiedDate AS new_modified, a.__END_AT AS new_end
        FROM {history("customers")} b
        LEFT JOIN {history("customers", f"(FROM bronze_customers WHERE {_NOT_ROLLED_BACK})")} a
        ON a.CustomerId = b.CustomerId AND a.ModifiedDate = b.ModifiedDate
        UNION ALL
        SELECT 'silver_orders', b.OrderId, b.ModifiedDate,
               CASE WHEN a.OrderId IS NULL THEN 'removed' WHEN NOT {rows_equal_sql("orders", "a", "b")} THEN 'reverted' END,
               a.ModifiedDate, NULL
        FROM {current("orders")} b
        LEFT JOIN {current("orders", f"(FROM bronze_orders WHERE {_NOT_ROLLED_BACK})")} a ON a.OrderId = b.OrderId)
    WHERE action IS NOT NULL
"""
