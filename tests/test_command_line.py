"""End-to-end CLI tests covering the lifecycle of a deployment."""

import shlex
from decimal import Decimal

import pytest

from siltworks.cli import main
from tests import shop
from tests.support import assert_rows_equal

TABLES = {
    "customers": "--driving-column ModifiedDate --keys CustomerId --scd-type 2",
    "orders": "--driving-column ModifiedDate --keys OrderId",
    "order_lines": "--driving-column RowVersion --keys OrderId LineNumber",
    "products": "--driving-column ModifiedDate --keys ProductId",
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Deploy a lake, complete its first daily run and return its root directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    lake_dir = tmp_path_factory.mktemp("lake")
    shop.write_source_export(
        spark,
        export_dir,
        "customers",
        [row[:3] for row in shop.CUSTOMER_HISTORY if row[-1] is None],
    )
    shop.write_source_export(spark, export_dir, "orders", shop.CURRENT_ORDERS)
    shop.write_source_export(
        spark, export_dir, "order_lines", [(11, 1, 7, 2, Decimal(25), b"\x01")]
    )
    shop.write_source_export(
        spark, export_dir, "products", [(7, "Anvil", "Tools", shop.april(1))]
    )
    commands = [
        "deploy --connection files",
        *(
            f"add-table {name} --source Shop dbo {name} {options}"
            for name, options in TABLES.items()
        ),
        f"daily --as-of {shop.AS_OF} --catalog-schema default --conf spark.siltworks.connection.files.folder={export_dir}",
    ]
    assert [run(command, lake_dir) for command in commands] == [0] * len(commands)
    return lake_dir


def run(command, lake_dir):
    return main([*shlex.split(command), "--lake", str(lake_dir)])


def test_daily_run_publishes_tables_to_catalog(spark, root):
    assert_rows_equal(spark.table("default.silver_orders"), shop.CURRENT_ORDERS)
    assert_rows_equal(
        spark.table("default.gold_customer_order_summary"), shop.CUSTOMER_SUMMARY
    )
    assert_rows_equal(spark.table("default.gold_daily_order_volume"), shop.DAILY_VOLUME)


def test_additional_gold_tables_and_live_views_can_be_queried_by_name(
    spark, root, tmp_path
):
    run(f"transform --as-of {shop.AS_OF} --gold-tables gold_product_sales", root)
    run("follow live_order_lines", root)
    sql = "SELECT ProductName, revenue, CustomerId FROM gold_product_sales JOIN live_order_lines USING (ProductId)"
    run(f"sql '{sql}' --output {tmp_path}/result", root)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [("Anvil", 50, 1)])


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("tables", "[OrderId, LineNumber]"),
        ("reconcile", "keep"),
        (
            "ingest --lookback-minutes 60",
            "destination=orders, status=polled, rows_landed=0",
        ),
        (
            "transform --rebuild orders --gold-tables",
            "table_name=silver_orders, status=refreshed, rows_read=6",
        ),
        (
            "ingest --table-lookback-minutes orders=5",
            "destination=orders, status=polled, rows_landed=0",
        ),
        (
            "repair orders --gold-tables",
            "table_name=silver_orders, inserted=0, updated=0, deleted=0",
        ),
        ("rewind order_lines 00", ""),
        ("withdraw orders --since 2020-01-01 --until 2020-01-02 --gold-tables", ""),
        ("audit balance", "bronze_order_lines"),
        ("unused-folders", "/specs/data/"),
    ],
)
def test_commands_print_expected_output(root, capsys, command, printed):
    assert run(command, root) == 0
    assert printed in capsys.readouterr().out


def test_dry_run_shows_which_field_would_change(root, capsys):
    run("edit-table products --driving-column ChangedOn", root)
    run("reconcile", root)
    run("edit-table products --driving-column ModifiedDate", root)
    assert "|driving_column|change|ModifiedDate|ChangedOn|" in capsys.readouterr().out


def test_builtin_job_reads_lake_bronze_tables(spark, root, tmp_path):
    main(["job", "silver.change_dedup", str(root), "--output", f"{tmp_path}/result"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        [(*row, 1) for row in shop.CURRENT_ORDERS],
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            f"add-table Orders --source Shop attic Orders {TABLES['orders']}",
            "destination_taken",
        ),
        ("edit-table invoices --no-enabled", "No control row"),
        ("rewind orders yesterday", "not a value like the cursor"),
        ("repair invoices", "it has no control row"),
        ("daily --spec ingest-test", "No deployed spec"),
    ],
)
def test_invalid_command_prints_error_and_exits_with_status_1(
    root, capsys, command, complaint
):
    assert run(command, root) == 1
    assert complaint in capsys.readouterr().err
