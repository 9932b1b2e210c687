"""Tests for JDBC sources using Spark's bundled Derby engine, which runs inside the Spark JVM and opens no port."""

import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from siltworks.control.manifest import PROD_SPEC_NAME, apply_manifest
from siltworks.errors import ConfigurationError, MissingTableError
from siltworks.runtime import create_small_dataframe
from siltworks.sources.connections import define_connection, open_source, scan_table
from tests import shop
from tests.support import assert_rows_equal, collect_rows

CONNECTION = "embedded"


class Database:
    def __init__(self, spark):
        self.spark = spark
        self.name = f"test_{uuid.uuid4().hex}"
        self.url = f"jdbc:derby:memory:{self.name}"

    def connect(self, attribute="create=true"):
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            f"{self.url};{attribute}"
        )

    def execute(self, sql):
        connection = self.connect()
        connection.createStatement().execute(sql)
        connection.close()

    def insert(self, table, df):
        df.write.jdbc(f"{self.url};create=true", f'"dbo"."{table}"', mode="append")

    def table(self, name):
        return open_source(self.spark, CONNECTION).table((self.name, "dbo", name))


@pytest.fixture(scope="module")
def database(spark):
    define_connection(
        spark, CONNECTION, {"url": "jdbc:derby:memory:{database}", "ranges": 8}
    )
    database = Database(spark)
    database.insert("Orders", shop.table(spark, "orders", shop.CURRENT_ORDERS))
    return database


def assert_read_in_parallel(scanned_df, source_df):
    assert_rows_equal(scanned_df, collect_rows(source_df))
    assert (
        max(
            count
            for _, count in collect_rows(
                scanned_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= source_df.count() / 4
    )


def test_scan_preserves_column_names_types_and_values(spark, database):
    rows = [
        (
            -(2**63),
            "",
            Decimal("-0.01"),
            date(1900, 1, 1),
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
        (
            2**63 - 1,
            "é\U0001f600 " * 9000,
            Decimal("9999999999999999.99"),
            date(2042, 1, 1),
            None,
        ),
        (None, None, None, None, None),
    ]
    schema = "`List No` bigint, `Größe` string, money decimal(18,2), day date, at timestamp_ntz"
    source_df = create_small_dataframe(spark, rows, schema)
    database.insert("Pick Lists", source_df)
    scanned_df = scan_table(
        spark, CONNECTION, database.name, "dbo", "Pick Lists", "List No"
    )
    assert scanned_df.dtypes == source_df.dtypes
    assert_rows_equal(scanned_df, rows)


def test_scan_partitions_are_balanced_despite_gaps_nulls_and_skew(spark, database):
    customer_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL WHEN id < 20 THEN id * 1000000000 ELSE id END"
    source_df = spark.range(1200).selectExpr("id", f"{customer_expr} AS customer")
    database.insert("Skewed", source_df)
    scanned_df = scan_table(
        spark, CONNECTION, database.name, "dbo", "Skewed", "customer"
    )
    assert_read_in_parallel(scanned_df, source_df)


@pytest.mark.parametrize(
    ("table", "value"),
    [
        ("Decimals", "CAST(id * 1000 AS DECIMAL(19))"),
        ("Dates", "date_add(DATE '2024-01-01', int(id))"),
        ("Times", "TIMESTAMP_NTZ '2024-01-01 00:00:00.5' + id * INTERVAL 1 MINUTE"),
    ],
)
def test_scan_partitions_table_without_integer_column(spark, database, table, value):
    source_df = spark.range(200).selectExpr(
        "md5(string(id)) AS code", f"IF(id < 5, NULL, {value}) AS value"
    )
    database.insert(table, source_df)
    assert_read_in_parallel(database.table(table).scan(), source_df)


def test_row_committed_during_poll_is_deferred_to_next_poll(spark, database):
    database.insert(
        "Customers", shop.table(spark, "customers", [(1, "Acme", shop.april(1))])
    )
    incremental_df = database.table("Customers").rows_since(
        "ModifiedDate", shop.april(1) - timedelta(milliseconds=1)
    )
    database.insert(
        "Customers", shop.table(spark, "customers", [(2, "Birch", shop.april(2))])
    )
    assert_rows_equal(incremental_df.select("CustomerId"), [(1,)])


@pytest.mark.parametrize(
    ("changed", "error"),
    [
        ({"connection": "unknown"}, ConfigurationError),
        ({"database": "shop;create=true"}, ConfigurationError),
        ({"table": 'No"Such'}, MissingTableError),
        ({"split_column": "Status"}, ConfigurationError),
    ],
)
def test_scan_rejects_invalid_settings(spark, database, changed, error):
    valid_settings = {
        "connection": CONNECTION,
        "database": database.name,
        "schema": "dbo",
        "table": "Orders",
    }
    with pytest.raises(error):
        scan_table(spark, **(valid_settings | changed))
