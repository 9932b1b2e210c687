"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from siltworks.control.manifest import PROD_SPEC_NAME, SPEC_SCHEMA
from siltworks.jobs import analytics, control, history, quality
from siltworks.operators.scd import END_AT, START_AT
from siltworks.quality import consistency, landing
from siltworks.runtime import create_small_dataframe
from siltworks.sales.tables import ORDERS, build_control_rows
from tests.support import assert_rows_equal

SCHEMAS = {
    "customers": """
        CustomerId bigint, CustomerName string, Email string, Segment string, Territory string,
        CreditLimit decimal(18,2), ParentCustomerId bigint, Notes string, ModifiedDate timestamp_ntz""",
    "orders": """
        OrderId bigint, CustomerId bigint, OrderDate date, TotalAmount decimal(18,2), Status string, Channel string,
        Remarks string, ModifiedDate timestamp_ntz""",
    "order_lines": """
        OrderId bigint, LineNumber int, ProductId bigint, Quantity int, UnitPrice decimal(18,2), RowVersion binary""",
}
LAST_DAY_OUTSIDE = date(2024, 10, 1)
FIRST_DAY_INSIDE = date(2024, 10, 2)


def hour(offset):
    return None if offset is None else datetime(2024, 6, 1) + timedelta(hours=offset)


def customer(
    customer_id,
    name,
    territory="North",
    modified=0,
    polled=100,
    segment="retail",
    credit=None,
    parent=None,
):
    credit = credit and Decimal(credit)
    return (
        customer_id,
        name,
        None,
        segment,
        territory,
        credit,
        parent,
        None,
        hour(modified),
        hour(polled),
    )


def order(
    order_id,
    customer_id,
    day=None,
    amount=None,
    status="placed",
    modified=0,
    polled=100,
):
    return (
        order_id,
        customer_id,
        day,
        amount and Decimal(amount),
        status,
        None,
        None,
        hour(modified),
        hour(polled),
    )


def line(order_id, line_number, quantity=1, price=None, version=1, product=1):
    return (
        order_id,
        line_number,
        product,
        quantity,
        price and Decimal(price),
        version.to_bytes(8),
        hour(100),
    )


@pytest.fixture
def run(spark, tmp_path):
    def create_table_df(name, rows):
        return create_small_dataframe(
            spark, rows, f"{SCHEMAS[name]}, polled_at timestamp_ntz"
        ).coalesce(1)

    def run_job(job, sources=None, **bronze_tables):
        for name, rows in bronze_tables.items():
            create_table_df(name, rows).write.parquet(
                f"{tmp_path}/bronze_{name}.parquet"
            )
        for name, rows in (sources or {}).items():
            create_table_df(name, rows).drop("polled_at").write.parquet(
                f"{tmp_path}/source_{name}.parquet"
            )
        return job(spark, str(tmp_path))

    return run_job


def test_dormant_customers_have_no_current_order_in_or_after_window(run):
    customers = [
        customer(key, name)
        for key, name in enumerate(["Old", "Edge", "Ahead", "Undated", "Never"])
    ]
    orders = [
        *(
            order(10, 0, LAST_DAY_OUTSIDE, 5),
            order(11, 0, date(2024, 1, 1), 6),
            order(12, 1, FIRST_DAY_INSIDE),
        ),
        *(
            order(13, 4, FIRST_DAY_INSIDE),
            order(13, 2, date(2030, 1, 1), modified=1),
            order(14, 3),
        ),
        order(15, None, FIRST_DAY_INSIDE),
    ]
    expected = [
        (0, "Old", 2, LAST_DAY_OUTSIDE, 11),
        (3, "Undated", 1, None, None),
        (4, "Never", 0, None, None),
    ]
    assert_rows_equal(
        run(analytics.dormant_customers, customers=customers, orders=orders), expected
    )


def test_top_customers_rank_by_revenue_then_id_within_each_territory(run):
    customers = [
        customer(1, "A"),
        customer(2, "B"),
        customer(3, "C"),
        customer(4, "D", None),
        customer(5, "Unpriced"),
    ]
    amounts = [(1, 5), (2, 2), (2, 3), (3, 9), (4, 1), (5, None), (99, 50)]
    orders = [
        order(key, customer_id, FIRST_DAY_INSIDE, amount)
        for key, (customer_id, amount) in enumerate(amounts)
    ]
    orders.append(order(20, 2, LAST_DAY_OUTSIDE, 100))
    north_ranking = [
        (3, "North", 1, "C", 1, 9),
        (1, "North", 2, "A", 1, 5),
        (2, "North", 3, "B", 2, 5),
    ]
    top_customers_df = run(
        analytics.top_customers_trailing, customers=customers, orders=orders
    )
    assert_rows_equal(top_customers_df, [*north_ranking, (4, None, 1, "D", 1, 1)])


def test_status_durations_merge_consecutive_versions_and_exclude_current_status(run):
    versions = [
        (1, "placed", 0),
        (1, "placed", 1),
        (1, "paid", 4),
        (1, None, 5),
        (2, "placed", 0),
        (2, "paid", 1),
    ]
    versions += [(3, "placed", 0), (3, "paid", 10), (4, "placed", 0)]
    orders = [
        order(key, 1, status=status, modified=modified)
        for key, status, modified in versions
    ]
    expected = [("placed", "paid", 3, 5.0, 4.0, 10.0), ("paid", None, 1, 1.0, 1.0, 1.0)]
    assert_rows_equal(run(history.order_status_durations, orders=orders), expected)


def test_poll_audit_classifies_rows_as_new_known_newer_or_late(run):
    arrivals = [
        (1, 5, 100),
        (1, 6, 100),
        (1, 5, 124),
        (1, 7, 124),
        (1, 4, 124),
        (2, 1, 124),
    ]
    orders = [
        order(key, 1, modified=modified, polled=polled)
        for key, modified, polled in arrivals
    ]
    audit_df = run(quality.poll_outcome_audit, orders=orders)
    outcomes_df = audit_df.select(
        "polled_at",
        "new_key_rows",
        "known_rows",
        "newer_rows",
        "late_rows",
        "cursor_after",
    )
    assert_rows_equal(
        outcomes_df,
        [(hour(100), 2, 0, 0, 0, hour(6)), (hour(124), 1, 1, 1, 1, hour(7))],
    )


def test_volume_anomalies_compare_same_weekday_of_previous_four_weeks(spark):
    volumes = {
        day: count
        for week, count in enumerate([2, 4, 8, 50])
        for day in range(7 * week, 7 * week + 7)
    }
    volumes |= {28: 13, 29: 12, 30: 3, 32: 2}
    polls = [(hour(24 * day),) for day, count in volumes.items() for _ in range(count)]
    daily_df = landing.volume_anomalies(
        create_small_dataframe(spark, polls, "polled_at timestamp_ntz")
    )
    expected = [
        (13, 6.0, "high"),
        (12, 6.0, "normal"),
        (3, 6.0, "normal"),
        (0, 6.0, "low"),
        (2, 6.0, "low"),
    ]
    assert_rows_equal(
        daily_df.filter("verdict != 'unknown'").drop("landing_date"), expected
    )
    assert daily_df.count() == 33


def test_freshness_counts_days_without_a_poll(spark):
    polls_df = create_small_dataframe(
        spark,
        [(hour(offset),) for offset in (6, 7, 54, 150)],
        "polled_at timestamp_ntz",
    )
    assert_rows_equal(
        landing.freshness(polls_df, date(2024, 6, 10)), [(hour(150), 3, 3, 4, 3)]
    )


def test_landing_lag_is_measured_from_modification_to_first_ingestion(run):
    arrivals = [
        (1, 90, 100),
        (1, 90, 900),
        (2, 102, 100),
        (3, 0, 100),
        (4, None, 100),
        (1, 899.5, 900),
    ]
    orders = [
        order(key, 1, modified=modified, polled=polled)
        for key, modified, polled in arrivals
    ]
    lags_df = run(quality.landing_lag_percentiles, customers=[], orders=orders)
    assert_rows_equal(
        lags_df.select(
            "table_name",
            "landing_month",
            "changes",
            "max_hours",
            "p50_hours",
            "p99_hours",
        ),
        [
            ("bronze_orders", date(2024, 6, 1), 3, 100.0, 10.0, 100.0),
            ("bronze_orders", date(2024, 7, 1), 1, 0.5, 0.5, 0.5),
        ],
    )


def test_row_balance_accounts_for_every_bronze_row(spark):
    unsequenced = [order(9, 1, modified=None)] * 4
    same_version = [order(1, 1, polled=polled) for polled in (100, 100, 124, 148)] + [
        order(1, 1, status="Placed")
    ]
    later = [order(1, 1, modified=1), order(1, 1, modified=2), order(2, None)]
    df = create_small_dataframe(
        spark,
        unsequenced + same_version + later,
        f"{SCHEMAS['orders']}, polled_at timestamp_ntz",
    )
    count_columns = [
        "bronze_rows",
        "unsequenced",
        "repeats",
        "conflicts",
        "superseded",
        "current_rows",
    ]
    assert_rows_equal(
        consistency.row_balance(df, ORDERS).select(count_columns), [(12, 4, 3, 1, 2, 2)]
    )


def test_primary_key_must_be_non_null_and_unique(run):
    customers = [
        customer(1, "Ana"),
        customer(2, "ana"),
        customer(3, "Ana", territory=None),
    ]
    lines = [line(1, 1), line(1, 2), line(1, 3, product=2), line(2, 1)]
    assert_rows_equal(
        run(
            quality.primary_key_check,
            sources={"customers": customers, "order_lines": lines},
        ).drop("table_name"),
        [
            ("OrderId", 4, 0, 2, 3, 2, False),
            ("OrderId,LineNumber", 4, 0, 4, 1, 0, True),
            ("OrderId,ProductId", 4, 0, 3, 2, 1, False),
            ("CustomerId", 3, 0, 3, 1, 0, True),
            ("Email", 3, 3, 1, 3, 2, False),
            ("CustomerName,Territory", 3, 1, 3, 1, 0, False),
        ],
    )


def test_sequence_conflicts_flag_case_and_null_differences_but_not_duplicates(run):
    conflicting = [
        customer(1, "Ana"),
        customer(1, "Ana", polled=124),
        customer(1, "ANA"),
        customer(1, "Ana", None),
    ]
    duplicated = [
        customer(2, "Bo"),
        customer(2, "Bo", polled=124),
        customer(2, "Bob", modified=1),
    ]
    unsequenced = [customer(3, name, modified=None) for name in ("Cy", "Di")]
    conflicts_df = run(
        quality.sequence_conflicts, customers=conflicting + duplicated + unsequenced
    )
    assert_rows_equal(conflicts_df, [(1, hour(0), 3, 4, "CustomerName,Territory")])


def test_source_silver_reconciliation_reports_first_matching_finding(run):
    silver_versions = {1: 5, 2: 5, 3: 5, 5: 5, 6: 5, 7: 5, 8: 10}
    source_versions = {2: None, 3: 10, 4: 9, 5: 6, 6: 4, 8: 10}
    silver, source = (
        [order(key, 1, modified=ts) for key, ts in side.items()]
        for side in (silver_versions, source_versions)
    )
    source.append(order(7, 1, status="paid", modified=5))
    diff_df = run(
        quality.source_silver_reconciliation, sources={"orders": source}, orders=silver
    )
    findings = [
        "deleted",
        "unsequenced",
        "pending",
        "missed_insert",
        "missed_update",
        "silver_ahead",
        "silent_change",
    ]
    assert_rows_equal(
        diff_df.select("OrderId", "finding"), enumerate(findings, start=1)
    )


def test_order_is_early_only_if_customer_is_late_arriving_or_missing(run):
    customers = [
        customer(1, "Same poll"),
        customer(2, "Late", polled=148),
        customer(3, "Unstamped", modified=None),
    ]
    orders = [
        *(
            order(10, 1),
            order(11, 2),
            order(11, 2, modified=1, polled=124),
            order(12, 2, polled=124),
        ),
        *(
            order(13, 2, polled=148),
            order(14, 3, polled=124),
            order(15, None),
            order(16, 4, modified=None),
        ),
    ]
    early_df = run(
        quality.orders_before_their_customer, customers=customers, orders=orders
    )
    assert_rows_equal(
        early_df,
        [(2, "late", 2, hour(100), hour(148)), (3, "missing", 1, hour(124), None)],
    )


def test_order_totals_are_reconciled_with_current_lines_to_the_cent(run):
    orders = [
        order(key, 1, amount=amount)
        for key, amount in enumerate([7, "7.01", None, None, 3])
    ]
    lines = [
        *(
            line(0, 1, 9, 9, version=0x7F),
            line(0, 1, 2, 2, version=0x80),
            line(0, 2, 1, 3),
            line(0, 3, None, 5),
        ),
        *(line(1, 1, 1, 7), line(2, 1), line(3, 1, 1, 4), line(5, 1, -1, 2)),
    ]
    assert_rows_equal(
        run(quality.order_total_mismatches, orders=orders, order_lines=lines),
        [
            (1, "mismatch", Decimal("7.01"), 7, 1),
            (3, "mismatch", None, 4, 1),
            (4, "no_lines", 3, None, 0),
            (5, "no_order", None, -2, 1),
        ],
    )


def test_account_hierarchy_rolls_up_descendant_orders_and_handles_cycles(run):
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 5, 7: 99}
    customers = [
        customer(key, "Account", parent=parent) for key, parent in parents.items()
    ]
    amounts = [(1, 1), (3, 2), (3, None), (4, 4), (6, 8), (99, 16)]
    orders = [
        order(key, customer_id, amount=amount)
        for key, (customer_id, amount) in enumerate(amounts)
    ]
    chain = [(1, 3, 3, 3), (2, 2, 2, 2), (3, 1, 2, 2)]
    cycle = [(4, 3, 2, 12), (5, 3, 2, 12), (6, 1, 1, 8)]
    rollup_df = run(
        analytics.account_hierarchy_value, customers=customers, orders=orders
    )
    assert_rows_equal(rollup_df, [*chain, *cycle, (7, 1, 0, None)])


def test_orders_join_latest_customer_record_including_nulls(run):
    customers = [
        customer(1, "Old"),
        customer(1, None, "South", modified=1),
        customer(2, "Unstamped", modified=None),
    ]
    orders = [order(10, 2), order(10, 1, modified=1), order(11, 2), order(12, None)]
    joined_df = run(
        analytics.orders_with_current_customer, customers=customers, orders=orders
    )
    assert_rows_equal(
        joined_df.select("OrderId", "customer_found", "CustomerName", "Territory"),
        [(10, True, None, "South"), (11, False, None, None), (12, False, None, None)],
    )


def test_customers_as_of_treats_version_start_as_inclusive(run):
    versions = [
        (1, "Before", 0),
        (1, "Then", 5),
        (1, "After", 6),
        (2, "Open", 1),
        (3, "Not yet", 6),
    ]
    customers = [
        customer(key, name, modified=modified) for key, name, modified in versions
    ]
    state_df = run(
        partial(history.customers_as_of, instant=hour(5)), customers=customers
    )
    assert_rows_equal(
        state_df.select("CustomerName", END_AT), [("Then", hour(6)), ("Open", None)]
    )


def test_audit_log_distinguishes_empty_string_from_null_and_skips_timestamp_only_changes(
    run,
):
    versions = [("", 5), ("", 5), (None, "5.5")]
    customers = [
        customer(1, name, modified=ts, credit=credit)
        for ts, (name, credit) in enumerate(versions)
    ]
    expected = [
        (1, hour(2), "CustomerName", "", None),
        (1, hour(2), "CreditLimit", "5.00", "5.50"),
    ]
    assert_rows_equal(
        run(history.customer_column_changes, customers=customers), expected
    )


def test_scd2_opens_period_when_tracked_values_revert_and_overwrites_untracked_columns(
    run,
):
    versions = [
        ("A", "North"),
        (None, "North"),
        ("B", None),
        ("C", None),
        ("C", "North"),
    ]
    customers = [
        customer(1, name, territory, modified=ts)
        for ts, (name, territory) in enumerate(versions)
    ]
    periods_df = run(history.scd2_tracked_columns, customers=customers)
    assert_rows_equal(
        periods_df.select("Territory", "CustomerName", START_AT, END_AT, "versions"),
        [
            ("North", None, hour(0), hour(2), 2),
            (None, "C", hour(2), hour(4), 2),
            ("North", "C", hour(4), None, 1),
        ],
    )


def test_daily_status_snapshot_assigns_midnight_change_to_new_day(run):
    orders = [
        order(1, 1, amount=5, modified=-100),
        order(1, 1, amount=6, status="paid", modified=24),
    ]
    orders += [order(2, 1, modified=30), order(2, 1, status=None, modified=47)]
    day1, day2, day3 = (date(2024, 6, day) for day in (1, 2, 3))
    snapshots_df = run(
        partial(history.order_status_daily_stock, first_day=day1, last_day=day3),
        orders=orders,
    )
    later_rows = [
        (day, *state)
        for day in (day2, day3)
        for state in [("paid", 1, 6), (None, 1, 0)]
    ]
    assert_rows_equal(snapshots_df, [(day1, "placed", 1, 5), *later_rows])


def test_segment_migration_ignores_intermediate_changes_and_separates_new_customers_from_null_segments(
    run,
):
    versions = [
        (1, 10, "retail", 5),
        (1, 15, "public", 99),
        (1, 20, "retail", 7),
        (2, 0, None, 4),
    ]
    versions += [(2, 11, "retail", None), (3, 11, "retail", 3), (4, 21, "retail", 1)]
    customers = [
        customer(key, "A", modified=ts, segment=segment, credit=credit)
        for key, ts, segment, credit in versions
    ]
    migrations_df = run(
        partial(history.customer_segment_migration, earlier=hour(10), later=hour(20)),
        customers=customers,
    )
    existing_customer_rows = [
        (False, "retail", "retail", 1, 2),
        (False, None, "retail", 1, -4),
    ]
    assert_rows_equal(
        migrations_df, [*existing_customer_rows, (True, None, "retail", 1, 3)]
    )


def test_revenue_uses_segment_in_effect_at_end_of_order_date(run):
    customers = [
        customer(1, "A", modified=23),
        customer(1, "A", modified=24, segment="public"),
    ]
    sales = [
        (1, date(2024, 5, 31), 1),
        (1, date(2024, 6, 1), 2),
        (1, date(2024, 6, 2), 4),
        (1, date(2024, 6, 3), 8),
    ]
    sales += [(None, date(2024, 6, 3), None), (1, None, 16)]
    orders = [order(key, *sale) for key, sale in enumerate(sales)]
    assert_rows_equal(
        run(history.segment_revenue_then_and_now, customers=customers, orders=orders),
        [
            (date(2024, 5, 1), None, "public", 1, 1),
            (date(2024, 6, 1), "retail", "public", 1, 2),
            (date(2024, 6, 1), "public", "public", 2, 12),
            (date(2024, 6, 1), None, None, 1, None),
        ],
    )


def test_open_order_timeline_splits_on_overlapping_but_not_adjacent_credit_limit_periods(
    run,
):
    customers = [
        customer(1, "A", modified=ts, credit=credit)
        for ts, credit in [(0, 1), (2, 2), (3, 3), (5, 4)]
    ]
    orders = [
        order(1, 1, modified=2),
        order(1, 1, status="delivered", modified=5),
        order(2, 1, modified=9),
    ]
    timeline_df = run(
        history.order_customer_timeline,
        customers=customers,
        orders=[*orders, order(3, 99)],
    )
    assert_rows_equal(
        timeline_df.select("OrderId", "valid_from", "valid_to", "CreditLimit"),
        [(1, hour(2), hour(3), 2), (1, hour(3), hour(5), 3), (2, hour(9), None, 4)],
    )


def test_bitemporal_history_applies_late_rows_and_ignores_duplicates(run):
    arrivals = [
        ("First", 0, 100),
        ("Third", 9, 100),
        ("First", 0, 124),
        ("Second", 4, 148),
    ]
    customers = [
        customer(1, name, modified=modified, polled=polled)
        for name, modified, polled in arrivals
    ]
    bitemporal_df = run(history.customer_bitemporal_history, customers=customers)
    assert_rows_equal(
        bitemporal_df.select("CustomerName", END_AT, "known_from", "known_to"),
        [
            ("First", hour(9), hour(100), hour(148)),
            ("First", hour(4), hour(148), None),
            ("Second", hour(9), hour(148), None),
            ("Third", None, hour(100), None),
        ],
    )


def test_manifest_dry_run_diffs_changed_entries_and_lists_fields_of_removed_entries(
    spark, run, tmp_path
):
    def build_entry(name, driving_column):
        source = {
            "source_catalog": "Shop",
            "source_schema": "dbo",
            "source_table": name.title(),
        }
        target = {
            "destination_catalog": "spark_catalog",
            "destination_schema": "bronze",
            "destination_table": name,
        }
        return {
            "table": source
            | target
            | {"table_configuration": {"driving_column": driving_column}}
        }

    objects = [
        *[build_entry("customers", "ModifiedDate")] * 2,
        build_entry("orders", None),
        build_entry("products", "ModifiedDate"),
    ]
    spec = (
        "1",
        PROD_SPEC_NAME,
        None,
        None,
        {"connection_name": "shop", "objects": objects},
    )
    create_small_dataframe(spark, [spec], SPEC_SCHEMA).write.parquet(
        f"{tmp_path}/deployed_specs.parquet"
    )
    build_control_rows(spark, "customers", "orders").write.parquet(
        f"{tmp_path}/ingestion_control.parquet"
    )
    assert_rows_equal(
        run(control.manifest_field_changes).drop(
            "destination_catalog", "destination_schema"
        ),
        [
            ("orders", 1, "driving_column", "change", None, "ModifiedDate"),
            ("products", 1, "source_catalog", "remove", "Shop", None),
            ("products", 1, "source_schema", "remove", "dbo", None),
            ("products", 1, "source_table", "remove", "Products", None),
            ("products", 1, "driving_column", "remove", "ModifiedDate", None),
        ],
    )
