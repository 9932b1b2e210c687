"""Data quality checks and audits for the order database's source and bronze tables."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.jobs.data import EXPORTED_AT, DataFolder
from siltworks.operators.extract import compute_cursor
from siltworks.operators.polls import poll_outcomes
from siltworks.quality import consistency, landing, profiles
from siltworks.runtime import run_concurrently, union_all
from siltworks.sales import reports
from siltworks.sales.tables import CUSTOMERS, ORDERS, SPECS

TIMESTAMP_CURSOR_TABLES = ("customers", "orders")
BRONZE_TABLES = (*TIMESTAMP_CURSOR_TABLES, "order_lines", "balances")
# Join or grouping key for each bronze table.
JOIN_COLUMNS = {
    "orders": "CustomerId",
    "order_lines": "ProductId",
    "balances": "CustomerId",
}
# Candidate primary keys for each source table.
KEY_CANDIDATES = {
    "order_lines": [["OrderId"], ["OrderId", "LineNumber"], ["OrderId", "ProductId"]],
    "customers": [["CustomerId"], ["Email"], ["CustomerName", "Territory"]],
}


def bronze_freshness(
    spark: SparkSession, data_dir: str, today: date = EXPORTED_AT.date()
) -> DataFrame:
    """Report the latest ingestion time and the days without data for each bronze table."""
    return _check_bronze_tables(
        spark, data_dir, BRONZE_TABLES, lambda df, _: landing.freshness(df, today)
    )


def landing_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually high or low daily ingestion volumes for each bronze table."""
    return _check_bronze_tables(
        spark, data_dir, BRONZE_TABLES, lambda df, _: landing.volume_anomalies(df)
    )


def landing_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ingestion lag percentiles for each bronze table with a timestamp cursor."""

    def compute_lag(df: DataFrame, table_name: str) -> DataFrame:
        return landing.ingestion_lag(df, SPECS[table_name].versioning)

    return _check_bronze_tables(spark, data_dir, TIMESTAMP_CURSOR_TABLES, compute_lag)


def cursor_overshoots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls where a future-dated row left the table's cursor ahead of the poll time."""

    def find_overshoots(df: DataFrame, table_name: str) -> DataFrame:
        return landing.cursor_overshoots(df, SPECS[table_name].versioning.sequence)

    return _check_bronze_tables(
        spark, data_dir, TIMESTAMP_CURSOR_TABLES, find_overshoots
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every column of each bronze table."""
    return _check_bronze_tables(
        spark, data_dir, BRONZE_TABLES, lambda df, _: profiles.profile_columns(df)
    )


def layer_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and silver for each table."""

    def reconcile_row_counts(df: DataFrame, table_name: str) -> DataFrame:
        return consistency.row_balance(df, SPECS[table_name].versioning)

    return _check_bronze_tables(spark, data_dir, BRONZE_TABLES, reconcile_row_counts)


def hot_key_detection(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Detect data skew by finding key values that account for a large share of a bronze table's rows."""

    def detect_hot_keys(df: DataFrame, table_name: str) -> DataFrame:
        hot_keys = profiles.find_hot_keys(
            df, JOIN_COLUMNS[table_name], min_share
        ).withColumnRenamed("row_count", "rows_estimate")
        return hot_keys.select(
            "key_value",
            F.lit(JOIN_COLUMNS[table_name]).alias("column_name"),
            "rows_estimate",
        )

    return _check_bronze_tables(spark, data_dir, JOIN_COLUMNS, detect_hot_keys)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate key is unique and non-null in its source table."""
    data = DataFolder(spark, data_dir)
    return union_all(
        profiles.check_candidate_key(data.source(table_name), candidate).select(
            F.lit(f"source_{table_name}").alias("table_name"),
            F.lit(",".join(candidate)).alias("candidate"),
            "*",
        )
        for table_name, candidates in KEY_CANDIDATES.items()
        for candidate in candidates
    )


def poll_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new keys, newer versions, known versions and late-arriving rows in each poll of orders."""
    return poll_outcomes(DataFolder(spark, data_dir).bronze("orders"), ORDERS)


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer versions with conflicting rows and list the columns that differ."""
    return consistency.find_conflicting_versions(
        DataFolder(spark, data_dir).bronze("customers"), CUSTOMERS
    )


def source_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and silver orders to find deletes, missed rows and silent updates that polling cannot detect."""
    data = DataFolder(spark, data_dir)
    cursor = compute_cursor(data.bronze("orders"), ORDERS.sequence)
    return consistency.detect_drift(
        data.source("orders"), data.bronze("orders"), ORDERS, cursor
    ).selectExpr(
        "OrderId",
        "finding",
        "source.ModifiedDate AS source_modified",
        "source.TotalAmount AS source_amount",
        "silver.ModifiedDate AS silver_modified",
        "silver.TotalAmount AS silver_amount",
    )


def orders_before_their_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose record is missing or was ingested after their orders."""
    data = DataFolder(spark, data_dir)
    return reports.early_orders(data.bronze("orders"), data.bronze("customers"))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not match the sum of their lines."""
    data = DataFolder(spark, data_dir)
    lines = data.current("order_lines", "Quantity", "UnitPrice")
    return reports.find_total_mismatches(data.current("orders", "TotalAmount"), lines)


def _check_bronze_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    check: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Run a check on the given bronze tables and union the results, adding a `table_name` column."""
    data = DataFolder(spark, data_dir)

    def make_check_task(table_name: str) -> Callable[[], DataFrame]:
        return lambda: check(data.bronze(table_name), table_name).select(
            F.lit(f"bronze_{table_name}").alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, map(make_check_task, table_names)))
