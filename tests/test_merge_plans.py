"""Check that merge cost scales with batch size: no large stored table is shuffled, even with broadcast joins disabled."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from siltworks.operators.scd import END_AT
from siltworks.sales.tables import SPECS
from siltworks.sales.views import LiveCustomerSummary, LiveOrderLines
from siltworks.tables import keyed, silver
from siltworks.tables.lake import Lake
from tests import shop
from tests.shop import april, order
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_rows_equal,
    get_downstream_operators,
    get_query_plan,
    collect_rows,
    session_settings,
)

IDS = range(500)
STORED_ROWS = {
    "customers": [
        (customer_id, "Regular", april(day))
        for customer_id in [*IDS, None]
        for day in (1, 3)
    ],
    "orders": [
        order(order_id, order_id or None, None, 1, modified=1) for order_id in IDS
    ],
    "order_lines": [
        (order_id, line_number, 7, 1, Decimal(1), b"\x01")
        for order_id in IDS
        for line_number in (1, 2)
    ],
}
PATCHES = {
    "customers": [(1, "Late", april(2)), (None, "Nameless", april(4))],
    "orders": [order(1, None, None, 2, modified=2)],
    "order_lines": [(2, 3, 7, 1, Decimal(1), b"\x02")],
}
CUSTOMER_BATCH = [
    (5, "Late", april(2)),
    (6, "Newer", april(4)),
    (None, "Late", april(2)),
]


@pytest.fixture(scope="module")
def large_lake(spark):
    """Yield a lake with bucketed silver tables and live views that lag each table by one upsert."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        lake = Lake.scratch(spark)
        for name, rows in STORED_ROWS.items():
            lake.silver(name, SPECS[name]).rebuild(shop.table(spark, name, rows))
        for view_type in (LiveCustomerSummary, LiveOrderLines):
            view_type(lake).refresh()
        for name, rows in PATCHES.items():
            lake.silver(name, SPECS[name]).upsert(shop.table(spark, name, rows))
        yield lake


def assert_stored_rows_not_shuffled(df, scans):
    """Assert that each bucketed scan is filtered to the batch's keys by a semi join before any shuffle or sort."""
    plan_lines = get_query_plan(df).splitlines()
    assert not [line for line in plan_lines if "Bucketed: false" in line]
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "Bucketed: true" in line
    ]
    assert len(scan_indices) == scans
    for index in scan_indices:
        tagged_lines = [
            line.replace("HashJoin", "Picks") if "LeftSemi" in line else line
            for line in plan_lines[:index]
        ]
        downstream_ops = get_downstream_operators(
            "\n".join([*tagged_lines, f"{plan_lines[index]} this scan"]), "this scan"
        )
        semi_join_index = max(
            i for i, name in enumerate(downstream_ops) if name.endswith("Picks")
        )
        assert not {"Exchange", "Sort"} & set(downstream_ops[semi_join_index:])


def test_scd2_merge_does_not_shuffle_open_or_closed_versions(spark, large_lake):
    customers = large_lake.silver("customers", SPECS["customers"])
    assert_stored_rows_not_shuffled(
        customers.changes_by(shop.table(spark, "customers", CUSTOMER_BATCH)), scans=2
    )


def test_batch_without_late_rows_skips_closed_versions(spark, large_lake):
    customers = large_lake.silver("customers", SPECS["customers"])
    changes_df = customers.changes_by(
        shop.table(spark, "customers", [(6, "Newer", april(4)), (999, "New", april(1))])
    )
    assert not set(changes_df.inputFiles()) & set(
        customers.stored().closed().inputFiles()
    )


def test_changes_are_identical_when_late_keys_exceed_broadcast_limit(
    spark, large_lake, monkeypatch
):
    customers = large_lake.silver("customers", SPECS["customers"])
    expected = collect_rows(
        customers.changes_by(shop.table(spark, "customers", CUSTOMER_BATCH))
    )
    monkeypatch.setattr(silver, "MAX_BROADCAST_KEYS", 0)
    assert len(expected) == 9
    assert_rows_equal(
        customers.changes_by(shop.table(spark, "customers", CUSTOMER_BATCH)), expected
    )


def test_reading_current_rows_skips_closed_version_files(spark, large_lake):
    files = large_lake.silver("customers", SPECS["customers"]).current().inputFiles()
    assert_rows_equal(spark.read.parquet(*files).select(END_AT).distinct(), [(None,)])


@pytest.mark.parametrize(
    ("view_type", "changed_rows"), [(LiveCustomerSummary, 2), (LiveOrderLines, 5)]
)
def test_incremental_view_refresh_does_not_shuffle_stored_tables(
    large_lake, view_type, changed_rows
):
    view = view_type(large_lake)
    tables = {
        name: large_lake.silver(name, spec).stored()
        for name, spec in view.inputs.items()
    }
    changes_df = view.advance(
        view.stored(),
        tables,
        {name: table.last_patch() for name, table in tables.items()},
    )
    assert_stored_rows_not_shuffled(changes_df, scans=2)
    assert changes_df.count() == changed_rows


def test_hot_leading_key_does_not_skew_buckets(spark, lake, as_if_large, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_ROWS_PER_LEADING_KEY", 100)
    skewed_df = spark.range(600).selectExpr("IF(id < 200, 0, id) AS head", "id AS line")
    table = lake.maintained("lines").replace(skewed_df, 600, identity=["head", "line"])
    assert (
        max(
            count
            for _, count in collect_rows(
                table.read().groupBy(F.input_file_name()).count()
            )
        )
        < 100
    )
    assert table.rows_matching(spark.range(201).toDF("head")).count() == 201
