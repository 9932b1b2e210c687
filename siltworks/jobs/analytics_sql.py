"""Expected results of the reports. Approximations and model outputs have none; the tests check their accuracy."""

from siltworks.jobs.data_sql import current

TRAILING_DAYS_FILTER = (
    f"SELECT * FROM {current('orders')} WHERE OrderDate >= DATE '2024-10-02'"
)

CUSTOMER_ORDER_TOTALS = f"""
    SELECT CustomerId, count(*) AS order_count, sum(TotalAmount) AS lifetime_value
    FROM {current("orders")} GROUP BY CustomerId
"""

ORDERS_WITH_CURRENT_CUSTOMER = f"""
    SELECT OrderId, o.CustomerId, OrderDate, TotalAmount, c.CustomerId IS NOT NULL AS customer_found,
           CustomerName, Segment, Territory
    FROM {current("orders")} o LEFT JOIN {current("customers")} c ON c.CustomerId = o.CustomerId
"""

TOP_CUSTOMERS_TRAILING = f"""
    WITH totals AS (
        SELECT CustomerId, Territory, CustomerName, count(*) AS order_count, sum(TotalAmount) AS revenue
        FROM {current("orders")} JOIN {current("customers")} USING (CustomerId)
        WHERE OrderDate >= DATE '2024-10-02' GROUP BY ALL)
    SELECT CustomerId, Territory,
           row_number() OVER (PARTITION BY Territory ORDER BY revenue DESC, CustomerId)::INT AS revenue_rank,
           CustomerName, order_count, revenue
    FROM totals WHERE revenue IS NOT NULL QUALIFY revenue_rank <= 10
"""

DORMANT_CUSTOMERS = f"""
    SELECT CustomerId, CustomerName, count(OrderId) AS order_count, max(OrderDate) AS last_order_date,
           sum(TotalAmount) AS lifetime_value
    FROM {current("customers")} LEFT JOIN {current("orders")} USING (CustomerId)
    GROUP BY ALL HAVING count(*) FILTER (OrderDate >= DATE '2024-10-02') = 0
"""

ACCOUNT_HIERARCHY_ROOTS = f"""
    WITH RECURSIVE accounts AS {current("customers")},
    rooted AS (
        SELECT CustomerId, CustomerId AS root_id, 0 AS depth FROM accounts
        WHERE ParentCustomerId IS NULL OR ParentCustomerId NOT IN (SELECT CustomerId FROM accounts)
        UNION ALL
        SELECT child.CustomerId, root_id, depth + 1
        FROM rooted JOIN accounts child ON child.ParentCustomerId = rooted.CustomerId)
    SELECT CustomerId, root_id, depth, root_id IS NULL AS reaches_loop FROM accounts LEFT JOIN rooted USING (CustomerId)
"""

ACCOUNT_HIERARCHY_VALUE = f"""
    WITH RECURSIVE accounts AS {current("customers")},
    families AS (
        SELECT CustomerId AS head, CustomerId AS member FROM accounts
        UNION
        SELECT head, child.CustomerId FROM families JOIN accounts child ON child.ParentCustomerId = member)
    SELECT head AS CustomerId, count(DISTINCT member) AS member_count, count(OrderId) AS order_count,
           sum(TotalAmount) AS family_value
    FROM families LEFT JOIN {current("orders")} o ON o.CustomerId = member GROUP BY head
"""
