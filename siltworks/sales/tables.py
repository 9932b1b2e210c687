"""Keys, driving columns and SCD types for the order database's tables."""

from pyspark.sql import DataFrame, SparkSession

from siltworks.control.table import REQUEST_SCHEMA
from siltworks.operators.scd import Versioning
from siltworks.runtime import create_small_dataframe
from siltworks.tables.silver import SilverSpec

CUSTOMERS = Versioning(("CustomerId",), "ModifiedDate")
ORDERS = Versioning(("OrderId",), "ModifiedDate")
ORDER_LINES = Versioning(("OrderId", "LineNumber"), "RowVersion")
PRODUCTS = Versioning(("ProductId",), "ModifiedDate")
BALANCES = Versioning(("CustomerId",), "ChangeSeq")

SPECS = {
    "customers": SilverSpec(CUSTOMERS, scd_type=2),
    "orders": SilverSpec(ORDERS, scd_type=1),
    "order_lines": SilverSpec(ORDER_LINES, scd_type=1),
    "products": SilverSpec(PRODUCTS, scd_type=1),
    "balances": SilverSpec(BALANCES, scd_type=2),
}


def build_control_rows(
    spark: SparkSession, *destinations: str, database: str = "Shop", schema: str = "dbo"
) -> DataFrame:
    """Build enabled control table rows for the given destinations, ready to insert."""

    def build_row(name: str) -> tuple:
        spec = SPECS[name]
        source_table = name.title().replace("_", "")
        location = (database, schema, source_table, "spark_catalog", "bronze", name)
        return (
            *location,
            spec.versioning.sequence,
            list(spec.versioning.keys),
            spec.scd_type,
            True,
        )

    return create_small_dataframe(spark, map(build_row, destinations), REQUEST_SCHEMA)
