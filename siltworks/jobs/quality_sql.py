"""Reference SQL queries for the data quality checks and audits that have exact results."""

from siltworks.jobs.data_sql import (
    TABLE_LAYOUTS,
    current,
    cursor,
    rows_equal_sql,
    source_columns,
    versions,
)
from siltworks.jobs.quality import TIMESTAMP_CURSOR_TABLES, JOIN_COLUMNS, KEY_CANDIDATES

BRONZE_FRESHNESS = " UNION ALL ".join(
    f"""
    SELECT 'bronze_{table}' AS table_name, max(polled_at) AS last_polled_at,
           (DATE '2025-01-06' - max(day))::INT AS days_behind, count(DISTINCT day) AS days_landed,
           coalesce(max(day) - min(day) + 1 - count(DISTINCT day), 0) AS days_missed,
           greatest(max(step) - 1, 0) AS longest_gap_days
    FROM (SELECT polled_at, polled_at::DATE AS day, day - lag(day) OVER (ORDER BY day) AS step FROM bronze_{table})"""
    for table in TABLE_LAYOUTS
)

_INGESTION_DATES = " UNION ALL ".join(
    f"SELECT 'bronze_{table}', polled_at::DATE FROM bronze_{table}"
    for table in TABLE_LAYOUTS
)
LANDING_VOLUME_ANOMALIES = f"""
    WITH landings(table_name, landing_date) AS ({_INGESTION_DATES}),
    days AS (
        SELECT table_name,
               unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE AS landing_date
        FROM landings GROUP BY table_name),
    volumes AS (
        SELECT table_name, landing_date, count(landings.table_name) AS landed_rows
        FROM days LEFT JOIN landings USING (table_name, landing_date) GROUP BY ALL),
    compared AS (
        SELECT *, (SELECT if(count(*) = 4, median(earlier.landed_rows), NULL) FROM volumes earlier
                   WHERE earlier.table_name = v.table_name
                     AND v.landing_date - earlier.landing_date IN (7, 14, 21, 28)) AS usual_rows
        FROM volumes v)
    SELECT *, CASE WHEN usual_rows IS NULL THEN 'unknown' WHEN landed_rows > 2 * usual_rows THEN 'high'
                   WHEN 2 * landed_rows < usual_rows THEN 'low' ELSE 'normal' END AS verdict
    FROM compared
"""

CURSOR_OVERSHOOTS = " UNION ALL ".join(f"""
    SELECT *, (epoch_us(cursor_after) - epoch_us(polled_at)) / 36e8 AS blind_hours
    FROM (SELECT 'bronze_{table}' AS table_name, polled_at, count(*) FILTER (ModifiedDate > polled_at) AS future_rows,
                 (SELECT max(ModifiedDate) FROM bronze_{table} WHERE polled_at <= b.polled_at) AS cursor_after
          FROM bronze_{table} b GROUP BY polled_at)
    WHERE cursor_after > polled_at""" for table in TIMESTAMP_CURSOR_TABLES)

LAYER_ROW_BALANCE = " UNION ALL ".join(f"""
    SELECT 'bronze_{table}' AS table_name, landed AS bronze_rows, landed - sequenced AS unsequenced,
           sequenced - different AS repeats, different - version_count AS conflicts,
           version_count - key_count AS superseded, key_count AS current_rows
    FROM (SELECT count(*) AS landed, count({sequence}) AS sequenced,
                 count(DISTINCT ({source_columns(table)})) FILTER ({sequence} IS NOT NULL) AS different,
                 (SELECT count(*) FROM {versions(table)}) AS version_count,
                 (SELECT count(*) FROM {current(table)}) AS key_count
          FROM bronze_{table})""" for table, (_, sequence, _) in TABLE_LAYOUTS.items())

HOT_KEY_DETECTION = " UNION ALL ".join(
    f"""
    SELECT 'bronze_{table}' AS table_name, {name} AS key_value, '{name}' AS column_name, count(*) AS rows_estimate
    FROM bronze_{table} WHERE {name} IS NOT NULL
    GROUP BY {name} HAVING count(*) > 0.015 * (SELECT count({name}) FROM bronze_{table})"""
    for table, name in JOIN_COLUMNS.items()
)

PRIMARY_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT 'source_{table}' AS table_name, '{",".join(candidate)}' AS candidate, count(*) AS row_count,
           count(*) FILTER ({" IS NULL OR ".join(candidate)} IS NULL) AS null_rows,
           count(*) FILTER (place = 1) AS distinct_keys, coalesce(max(place), 0) AS largest_group,
           row_count - distinct_keys AS rows_lost, null_rows = 0 AND rows_lost = 0 AS usable
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(candidate)}) AS place FROM source_{table})"""
    for table, candidates in KEY_CANDIDATES.items()
    for candidate in candidates
)

POLL_OUTCOME_AUDIT = """
    WITH compared AS (
        SELECT polled_at, ModifiedDate,
               (SELECT list(k.ModifiedDate) FROM bronze_orders k
                WHERE k.OrderId = b.OrderId AND k.polled_at < b.polled_at AND k.ModifiedDate IS NOT NULL) AS known
        FROM bronze_orders b),
    judged AS (
        SELECT *, CASE WHEN ModifiedDate IS NULL THEN 'unsequenced' WHEN known IS NULL THEN 'new_key'
                       WHEN list_contains(known, ModifiedDate) THEN 'known'
                       WHEN ModifiedDate > list_max(known) THEN 'newer' ELSE 'late' END AS outcome
        FROM compared)
    SELECT polled_at, count(*) AS landed_rows, count(*) FILTER (outcome = 'unsequenced') AS unsequenced_rows,
           count(*) FILTER (outcome = 'new_key') AS new_key_rows, count(*) FILTER (outcome = 'known') AS known_rows,
           count(*) FILTER (outcome = 'newer') AS newer_rows, count(*) FILTER (outcome = 'late') AS late_rows,
           max(max(ModifiedDate)) OVER (ORDER BY polled_at) AS cursor_after
    FROM judged GROUP BY polled_at
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in TABLE_LAYOUTS["customers"][2]
)
SEQUENCE_CONFLICTS = f"""
    SELECT CustomerId, ModifiedDate, count(DISTINCT ({source_columns("customers")})) AS variants,
           count(*) AS landed_rows, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
    FROM bronze_customers WHERE ModifiedDate IS NOT NULL GROUP BY CustomerId, ModifiedDate HAVING variants > 1
"""

SOURCE_SILVER_RECONCILIATION = f"""
    SELECT coalesce(s.OrderId, t.OrderId) AS OrderId,
           CASE WHEN s.OrderId IS NULL THEN 'deleted' WHEN s.ModifiedDate IS NULL THEN 'unsequenced'
                WHEN coalesce(s.ModifiedDate >= {cursor("orders")}, true) THEN 'pending'
                WHEN t.OrderId IS NULL THEN 'missed_insert' WHEN s.ModifiedDate > t.ModifiedDate THEN 'missed_update'
                WHEN s.ModifiedDate < t.ModifiedDate THEN 'silver_ahead' ELSE 'silent_change' END AS finding,
           s.ModifiedDate AS source_modified, s.TotalAmount AS source_amount,
           t.ModifiedDate AS silver_modified, t.TotalAmount AS silver_amount
    FROM source_orders s FULL JOIN {current("orders")} t ON t.OrderId = s.OrderId
    WHERE NOT {rows_equal_sql("orders", "s", "t")}
"""

ORDERS_BEFORE_THEIR_CUSTOMER = """
    WITH landed AS (
        SELECT CustomerId, min(polled_at) AS customer_landed_at
        FROM bronze_customers WHERE ModifiedDate IS NOT NULL GROUP BY CustomerId)
    SELECT CustomerId, if(customer_landed_at IS NULL, 'missing', 'late') AS finding,
           count(DISTINCT OrderId) AS early_orders, min(polled_at) AS first_order_landed_at, customer_landed_at
    FROM bronze_orders LEFT JOIN landed USING (CustomerId)
    WHERE ModifiedDate IS NOT NULL AND CustomerId IS NOT NULL
      AND (customer_landed_at IS NULL OR customer_landed_at > polled_at)
    GROUP BY ALL
"""

ORDER_TOTAL_MISMATCHES = f"""
    WITH compared AS (
        SELECT coalesce(o.OrderId, l.OrderId) AS OrderId, count(o.OrderId) AS headers, max(TotalAmount) AS TotalAmount,
               sum(Quantity * UnitPrice::DECIMAL(28, 2)) AS line_total, count(l.OrderId) AS line_count
        FROM {current("orders")} o FULL JOIN {current("order_lines")} l ON l.OrderId = o.OrderId GROUP BY 1)
    SELECT OrderId, CASE WHEN headers = 0 THEN 'no_order' WHEN line_count = 0 THEN 'no_lines'
                         WHEN TotalAmount IS DISTINCT FROM line_total THEN 'mismatch' END AS finding,
           TotalAmount, line_total, line_count
    FROM compared WHERE finding IS NOT NULL
"""
