"""Reference SQL queries for the expected results of the history jobs."""

from siltworks.jobs.data_sql import (
    TABLE_LAYOUTS,
    current,
    history,
    source_columns,
    versions,
    latest_first_order_sql,
)

_ORDERS_WITH_VERSION = f"""
    (SELECT *, (OrderDate + 1)::TIMESTAMP AS midnight FROM {current("orders")}) o
    ASOF LEFT JOIN {versions("customers")} c ON o.CustomerId = c.CustomerId AND o.midnight > c.ModifiedDate"""


def _customers_as_of_sql(instant: str) -> str:
    return f"(FROM {history('customers')} WHERE __START_AT <= '{instant}' AND coalesce(__END_AT > '{instant}', true))"


CUSTOMERS_AS_OF = (
    f"SELECT * EXCLUDE (__START_AT) FROM {_customers_as_of_sql('2024-07-01')}"
)

ORDERS_WITH_CUSTOMER_AS_OF = f"""
    SELECT OrderId, o.CustomerId, OrderDate, TotalAmount, CustomerName, Segment, CreditLimit,
           c.ModifiedDate AS version_start
    FROM {_ORDERS_WITH_VERSION}
"""

CUSTOMER_COLUMN_CHANGES = f"WITH versions AS {history('customers')} " + " UNION ALL ".join(
    f"""
    SELECT later.CustomerId, later.ModifiedDate, '{name}' AS column_name,
           earlier.{name}::VARCHAR AS old_value, later.{name}::VARCHAR AS new_value
    FROM versions earlier JOIN versions later
    ON later.CustomerId = earlier.CustomerId AND later.__START_AT = earlier.__END_AT
    WHERE later.{name} IS DISTINCT FROM earlier.{name}"""
    for name in TABLE_LAYOUTS["customers"][2]
)

SCD2_TRACKED_COLUMNS = f"""
    WITH marked AS (
        SELECT *, [Segment, Territory] IS DISTINCT FROM lag([Segment, Territory]) OVER by_time AS opens
        FROM {history("customers")} WINDOW by_time AS (PARTITION BY CustomerId ORDER BY ModifiedDate)),
    numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY CustomerId ORDER BY ModifiedDate) AS period FROM marked)
    SELECT CustomerId, Segment, Territory, last(CustomerName ORDER BY ModifiedDate) AS CustomerName,
           last(CreditLimit ORDER BY ModifiedDate) AS CreditLimit, min(__START_AT) AS __START_AT,
           last(__END_AT ORDER BY ModifiedDate) AS __END_AT, count(*) AS versions
    FROM numbered GROUP BY CustomerId, Segment, Territory, period
"""

CUSTOMER_BITEMPORAL_HISTORY = f"""
    WITH polls AS (SELECT DISTINCT CustomerId, polled_at AS known_from FROM bronze_customers),
    known AS (
        SELECT CustomerId, known_from, ModifiedDate AS __START_AT, CustomerName, CreditLimit
        FROM polls JOIN bronze_customers USING (CustomerId) WHERE polled_at <= known_from AND ModifiedDate IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY CustomerId, known_from, ModifiedDate ORDER BY {latest_first_order_sql("customers")}) = 1),
    histories AS (
        SELECT *, lead(__START_AT) OVER (PARTITION BY CustomerId, known_from ORDER BY __START_AT) AS __END_AT
        FROM known),
    changed AS (
        SELECT * FROM histories
        QUALIFY (CustomerName, CreditLimit, __END_AT) IS DISTINCT FROM
                lag((CustomerName, CreditLimit, __END_AT))
                OVER (PARTITION BY CustomerId, __START_AT ORDER BY known_from))
    SELECT CustomerId, __START_AT, known_from,
           lead(known_from) OVER (PARTITION BY CustomerId, __START_AT ORDER BY known_from) AS known_to,
           __END_AT, CustomerName, CreditLimit
    FROM changed
"""

ORDER_CUSTOMER_TIMELINE = f"""
    SELECT OrderId, greatest(o.__START_AT, c.__START_AT) AS valid_from, least(o.__END_AT, c.__END_AT) AS valid_to,
           CustomerId, Status, TotalAmount, CreditLimit
    FROM {history("orders")} o JOIN {history("customers")} c USING (CustomerId)
    WHERE Status IN ('placed', 'paid', 'shipped') AND coalesce(valid_from < valid_to, true)
"""

ORDER_STATUS_DURATIONS = f"""
    WITH entries AS (
        SELECT * FROM {versions("orders")}
        QUALIFY [Status] IS DISTINCT FROM lag([Status]) OVER (PARTITION BY OrderId ORDER BY ModifiedDate)),
    stays AS (
        SELECT Status AS from_status, lead(Status) OVER by_time AS to_status,
               (epoch_us(lead(ModifiedDate) OVER by_time) - epoch_us(ModifiedDate)) / 3.6e9 AS hours
        FROM entries WINDOW by_time AS (PARTITION BY OrderId ORDER BY ModifiedDate))
    SELECT from_status, to_status, count(*) AS transitions,
           avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS max_hours
    FROM stays WHERE hours IS NOT NULL GROUP BY ALL
"""

ORDER_STATUS_DAILY_STOCK = f"""
    SELECT midnight::DATE - 1 AS stock_date, Status, count(*) AS order_count,
           coalesce(sum(TotalAmount), 0) AS total_amount
    FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) days(midnight)
    JOIN {history("orders")} ON __START_AT < midnight AND coalesce(__END_AT, 'infinity') >= midnight
    GROUP BY ALL
"""

CUSTOMER_SEGMENT_MIGRATION = f"""
    SELECT earlier.CustomerId IS NULL AS is_new, earlier.Segment AS from_segment, later.Segment AS to_segment,
           count(*) AS customer_count,
           sum(coalesce(later.CreditLimit, 0)) - sum(coalesce(earlier.CreditLimit, 0)) AS credit_change
    FROM {_customers_as_of_sql("2024-10-01")} later
    LEFT JOIN {_customers_as_of_sql("2024-04-01")} earlier ON earlier.CustomerId = later.CustomerId
    GROUP BY ALL
"""

SEGMENT_REVENUE_THEN_AND_NOW = f"""
    SELECT date_trunc('month', OrderDate)::DATE AS order_month, c.Segment AS segment_then,
           today.Segment AS segment_now, count(*) AS order_count, sum(TotalAmount) AS revenue
    FROM {_ORDERS_WITH_VERSION} LEFT JOIN {current("customers")} today ON today.CustomerId = o.CustomerId
    WHERE OrderDate IS NOT NULL GROUP BY ALL
"""

SILVER_CHANGE_FEED = f"""
    WITH polls AS (SELECT DISTINCT OrderId, polled_at AS poll FROM bronze_orders),
    states AS (
        SELECT OrderId, poll, struct_pack({source_columns("orders")}) AS new_row
        FROM polls JOIN bronze_orders USING (OrderId) WHERE polled_at <= poll AND ModifiedDate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY OrderId, poll ORDER BY {latest_first_order_sql("orders")}) = 1),
    steps AS (SELECT *, lag(new_row) OVER (PARTITION BY OrderId ORDER BY poll) AS old_row FROM states)
    SELECT OrderId, poll AS polled_at, if(old_row IS NULL, 'insert', 'update') AS change_type,
           new_row.ModifiedDate, new_row.CustomerId, new_row.OrderDate, new_row.TotalAmount,
           old_row.CustomerId AS old_customer_id, old_row.OrderDate AS old_order_date,
           old_row.TotalAmount AS old_total_amount
    FROM steps WHERE new_row IS DISTINCT FROM old_row
"""
