"""Sales views maintained incrementally from the bronze streams."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import internal_name
from siltworks.functions.dates import today
from siltworks.operators.joins import lookup_join
from siltworks.operators.merge import SIGN
from siltworks.operators.scd import open_versions
from siltworks.runtime import union_all
from siltworks.sales.gold import DAILY_ORDER_VOLUME, in_trailing_window
from siltworks.sales.tables import SPECS
from siltworks.streaming.views import Changes, IncrementalView, Tables
from siltworks.tables.keyed import KeyedTable
from siltworks.tables.lake import Lake

_PRICED = internal_name("priced_orders")


class LiveDailyVolume(IncrementalView):
    """Daily order count and revenue for the trailing window relative to `as_of` (default: today).

    Running totals for all dates are stored in the table's folder, so sliding the window does not read silver.
    """

    name = "live_daily_order_volume"
    identity = ["OrderDate"]
    inputs = {"orders": SPECS["orders"]}

    def __init__(self, lake: Lake, as_of: date | None = None):
        super().__init__(lake)
        self._as_of = as_of

    def compute(self, tables: Tables) -> DataFrame:
        return _update_totals(
            "OrderDate", "revenue", _as_inserts(tables["orders"].read())
        ).drop(SIGN)

    def advance(self, view: KeyedTable, tables: Tables, changes: Changes) -> DataFrame:
        return _update_totals(
            "OrderDate",
            "revenue",
            changes["orders"],
            view.rows_matching(changes["orders"]),
        )

    def stored(self) -> KeyedTable:
        return KeyedTable.open(
            self._lake.spark, f"{self._lake.gold(self.name).folder}/totals"
        )

    def read(self) -> DataFrame:
        return self._lake.gold(self.name).read()

    def publish(self, view: KeyedTable) -> None:
        table = self._lake.gold(self.name)
        as_of = self._as_of or today(self._lake.spark)
        if table.properties.get("built_from") != (
            built_from := [as_of.isoformat(), view.last_write]
        ):
            window_totals = view.read_public().filter(
                in_trailing_window("OrderDate", as_of)
            )
            table = table.replace(
                window_totals, comment=DAILY_ORDER_VOLUME.comment, built_from=built_from
            )
        self._lake.publish(self.name, table)


class LiveCustomerSummary(IncrementalView):
    """Order count, lifetime value and current name for each customer."""

    name = "live_customer_order_summary"
    identity = ["CustomerId"]
    inputs = {"orders": SPECS["orders"], "customers": SPECS["customers"]}
    sized_like = "customers"

    def compute(self, tables: Tables) -> DataFrame:
        totals = _update_totals(
            "CustomerId", "lifetime_value", _as_inserts(tables["orders"].read())
        )
        return self._named(totals.drop(SIGN), tables["customers"].current())

    def advance(self, view: KeyedTable, tables: Tables, changes: Changes) -> DataFrame:
        changed_customers = open_versions(changes["customers"])
        affected_keys = union_all(
            df.select("CustomerId") for df in (changes["orders"], changed_customers)
        )
        totals = _update_totals(
            "CustomerId",
            "lifetime_value",
            changes["orders"],
            view.rows_matching(affected_keys),
        )
        return self._named(totals, tables["customers"].rows_matching(affected_keys))

    @staticmethod
    def _named(totals: DataFrame, customers: DataFrame) -> DataFrame:
        joined = totals.join(
            customers.select("CustomerId", "CustomerName"), "CustomerId", "left"
        )
        return joined.select(
            "CustomerId", "CustomerName", *totals.drop("CustomerId").columns
        )


class LiveOrderLines(IncrementalView):
    """Current order lines left-joined to their current order headers, regardless of arrival order."""

    name = "live_order_lines"
    identity = ["OrderId", "LineNumber"]
    inputs = {"order_lines": SPECS["order_lines"], "orders": SPECS["orders"]}
    sized_like = "order_lines"

    def compute(self, tables: Tables) -> DataFrame:
        return self._with_headers(
            tables, tables["order_lines"].read(), tables["orders"].read()
        )

    def advance(self, view: KeyedTable, tables: Tables, changes: Changes) -> DataFrame:
        affected_keys = union_all(df.select("OrderId") for df in changes.values())
        lines = tables["order_lines"].rows_matching(affected_keys)
        joined = self._with_headers(
            tables, lines, tables["orders"].rows_matching(affected_keys)
        )
        net_changes = (
            changes["order_lines"]
            .groupBy(self.identity)
            .agg(F.sum(SIGN).cast("int").alias(SIGN))
        )
        return union_all([_as_inserts(joined), net_changes.filter(f"{SIGN} < 0")])

    def _with_headers(
        self, tables: Tables, lines: DataFrame, orders: DataFrame
    ) -> DataFrame:
        lines = lines.select(
            "OrderId", "LineNumber", "ProductId", "Quantity", "UnitPrice"
        )
        headers = orders.selectExpr(
            "OrderId", "true AS has_order", "CustomerId", "OrderDate", "Status"
        )
        sample_source = tables["order_lines"].unmerged()
        joined = lookup_join(
            lines,
            headers,
            ["OrderId"],
            "left",
            sample_source.read(),
            sample_source.row_count,
        )
        return joined.fillna({"has_order": False})


LIVE_VIEWS = {
    view.name: view for view in (LiveCustomerSummary, LiveDailyVolume, LiveOrderLines)
}


def _as_inserts(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"1 AS {SIGN}")


def _update_totals(
    group_column: str,
    amount_column: str,
    signed_orders: DataFrame,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Apply signed order changes to the `earlier` totals. Return signed rows, marking empty groups for deletion.

    Orders with a non-null amount are counted separately, so the sum reverts to null when the last one is retracted.
    """
    deltas = signed_orders.selectExpr(
        group_column,
        f"{SIGN} AS order_count",
        f"IF(TotalAmount IS NULL, 0, {SIGN}) AS {_PRICED}",
        f"IF({SIGN} > 0, TotalAmount, -TotalAmount) AS {amount_column}",
    )
    sum_type = deltas.agg(F.sum(amount_column)).schema[0].dataType
    combined = (
        deltas
        if earlier is None
        else union_all([deltas, earlier.select(deltas.columns)])
    )
    return combined.groupBy(group_column).agg(
        F.expr("sum(order_count) AS order_count"),
        F.expr(f"sum({_PRICED}) AS {_PRICED}"),
        F.expr(f"IF(sum({_PRICED}) > 0, sum({amount_column}), NULL)")
        .cast(sum_type)
        .alias(amount_column),
        F.expr(f"IF(sum(order_count) > 0, 1, -1) AS {SIGN}"),
    )
