"""Expected results of the incremental extraction jobs."""

from siltworks.jobs.data_sql import cursor, polled_rows_sql
from siltworks.jobs.extraction import LOOKBACK_DAYS

INCREMENTAL_EXTRACT = f"""
    SELECT *, coalesce(ModifiedDate = {cursor("orders")}, false) AS at_cursor FROM {polled_rows_sql("orders")}
"""

INCREMENTAL_EXTRACT_ROWVERSION = f"""
    SELECT * REPLACE (hex(RowVersion) AS RowVersion),
           NOT EXISTS (FROM bronze_order_lines b
                       WHERE b.OrderId = p.OrderId AND b.LineNumber = p.LineNumber) AS is_new_key
    FROM {polled_rows_sql("order_lines")} p
"""

LOOKBACK_REPOLL = f"""
    SELECT *, coalesce(ModifiedDate < {cursor("orders")}, false) AS recovered
    FROM {polled_rows_sql("orders", bound=f"{cursor('orders')} - INTERVAL 30 DAY")}
"""

_LOOKBACK_BOUNDS = {
    days: f"{cursor('orders')} - INTERVAL {days} DAY" for days in LOOKBACK_DAYS
}
LOOKBACK_SIZING = " UNION ALL ".join(
    f"""
    SELECT {days} AS lookback_days, count(*) AS rows_read,
           (SELECT count(*) FROM {polled_rows_sql("orders", bound)}) AS rows_landed
    FROM source_orders WHERE ModifiedDate >= coalesce({bound}, ModifiedDate)"""
    for days, bound in _LOOKBACK_BOUNDS.items()
)
