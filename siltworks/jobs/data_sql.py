"""DuckDB SQL helpers for the expected results of the jobs.

The SQL in these modules favours readability over speed, and reads a data folder's tables as views of the same names.
"""

# Per source table: its key columns, its driving column, and its other columns in table order.
TABLE_LAYOUTS = {
    "customers": (
        ["CustomerId"],
        "ModifiedDate",
        [
            "CustomerName",
            "Email",
            "Segment",
            "Territory",
            "CreditLimit",
            "ParentCustomerId",
            "Notes",
        ],
    ),
    "orders": (
        ["OrderId"],
        "ModifiedDate",
        ["CustomerId", "OrderDate", "TotalAmount", "Status", "Channel", "Remarks"],
    ),
    "order_lines": (
        ["OrderId", "LineNumber"],
        "RowVersion",
        ["ProductId", "Quantity", "UnitPrice"],
    ),
    "balances": (["CustomerId"], "ChangeSeq", ["Balance", "OnHold"]),
}


def source_columns(table: str, prefix: str = "") -> str:
    keys, sequence_col, payload_cols = TABLE_LAYOUTS[table]
    return ", ".join(prefix + name for name in [*keys, *payload_cols, sequence_col])


def rows_equal_sql(table: str, left: str, right: str) -> str:
    columns = source_columns(table).split(", ")
    return (
        "("
        + " AND ".join(
            f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
        )
        + ")"
    )


def latest_first_order_sql(table: str) -> str:
    _, sequence_col, payload_cols = TABLE_LAYOUTS[table]
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in [sequence_col, *payload_cols]
    )


def current(table: str, relation: str | None = None) -> str:
    """Build a subquery for the latest record per key in `relation`, which defaults to the table's bronze archive."""
    return _latest_records_sql(table, TABLE_LAYOUTS[table][0], relation)


def versions(table: str, relation: str | None = None) -> str:
    keys, sequence_col, _ = TABLE_LAYOUTS[table]
    return _latest_records_sql(table, [*keys, sequence_col], relation)


def history(table: str, relation: str | None = None) -> str:
    keys, sequence_col, _ = TABLE_LAYOUTS[table]
    return f"""(
        SELECT *, {sequence_col} AS __START_AT,
               lead({sequence_col}) OVER (PARTITION BY {", ".join(keys)} ORDER BY {sequence_col}) AS __END_AT
        FROM {versions(table, relation)})"""


def landed_before(table: str, cutoff_date: str) -> str:
    return f"(SELECT * FROM bronze_{table} WHERE polled_at < TIMESTAMP '{cutoff_date}')"


def cursor(table: str) -> str:
    return f"(SELECT max({TABLE_LAYOUTS[table][1]}) FROM bronze_{table})"


def polled_rows_sql(table: str, bound: str | None = None) -> str:
    """Build a subquery for the source rows a poll would ingest starting at `bound`, which defaults to the cursor."""
    sequence_col = TABLE_LAYOUTS[table][1]
    return f"""(
        SELECT * FROM source_{table} s
        WHERE {sequence_col} >= coalesce({bound or cursor(table)}, {sequence_col})
          AND NOT EXISTS (SELECT 1 FROM bronze_{table} b WHERE {rows_equal_sql(table, "s", "b")}))"""


def bronze_after_poll_sql(table: str) -> str:
    return f"(SELECT {source_columns(table)} FROM bronze_{table} UNION ALL SELECT * FROM {polled_rows_sql(table)})"


def customer_summary_sql(orders: str, customers: str) -> str:
    return f"""
        SELECT o.CustomerId, c.CustomerName, count(*) AS order_count, sum(TotalAmount) AS lifetime_value
        FROM {orders} o LEFT JOIN {customers} c ON c.CustomerId = o.CustomerId
        GROUP BY ALL"""


def daily_volume_sql(orders: str, first_day: str) -> str:
    return f"""
        SELECT OrderDate, count(*) AS order_count, sum(TotalAmount) AS revenue
        FROM {orders} WHERE OrderDate >= DATE '{first_day}' GROUP BY OrderDate"""


def _latest_records_sql(
    table: str, partition_cols: list[str], relation: str | None
) -> str:
    return f"""(
        SELECT {source_columns(table)} FROM {relation or f"bronze_{table}"} WHERE {TABLE_LAYOUTS[table][1]} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {", ".join(partition_cols)} ORDER BY {latest_first_order_sql(table)}) = 1)"""
