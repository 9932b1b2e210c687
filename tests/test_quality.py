"""Tests for data quality checks and table maintenance, using tables small enough to verify manually."""

import random

from pyspark.sql import functions as F

from siltworks.operators import scd
from siltworks.operators.scd import END_AT, POLLED_AT, START_AT
from siltworks.operators.upkeep import collapse_duplicates, apply_retention
from siltworks.quality.consistency import find_interval_errors
from siltworks.quality.profiles import table_stats
from siltworks.runtime import create_small_dataframe
from tests import brute_force
from tests.brute_force import CHANGE_SCHEMA, VERSIONING
from tests.support import assert_rows_equal, collect_rows

CHANGES = brute_force.generate_random_changes(random.Random(8), count=400)


def create_bronze_df(spark):
    rows = [(*row, i % 4) for i, row in enumerate(CHANGES)]
    return create_small_dataframe(spark, rows, f"{CHANGE_SCHEMA}, {POLLED_AT} int")


def test_find_interval_errors_reports_each_error_type(spark):
    expected_errors = [
        (1, 10, None, 20, "stale_open"),
        (1, 20, 20, 30, "inverted"),
        (1, 30, 45, 40, "overlap"),
        (1, 40, 45, 50, "gap"),
    ]
    valid_rows = [(1, 50, None), (None, 10, 20), (None, 20, None)]
    versions_df = create_small_dataframe(
        spark,
        [row[:3] for row in expected_errors] + valid_rows,
        f"id int, {START_AT} int, {END_AT} int",
    )
    assert_rows_equal(find_interval_errors(versions_df, ("id",)), expected_errors)


def test_scd2_history_has_no_interval_errors(spark, as_if_large):
    assert_rows_equal(
        find_interval_errors(
            scd.history(create_bronze_df(spark), VERSIONING), VERSIONING.keys
        ),
        [],
    )


def test_table_stats_counts_null_as_distinct_key(spark):
    df = create_small_dataframe(
        spark, [(1, "a", 0, 5), (1, "b", 0, 7), (None, "c", 0, None)], CHANGE_SCHEMA
    )
    assert_rows_equal(table_stats(df, VERSIONING), [(3, 2, 7)])


def test_compaction_preserves_history(spark):
    deduplicated_rows = collect_rows(collapse_duplicates(create_bronze_df(spark)))
    assert (
        len(deduplicated_rows)
        < sum(row[4] for row in deduplicated_rows)
        == len(CHANGES)
    )
    assert brute_force.history(
        row[:4] for row in deduplicated_rows
    ) == brute_force.history(CHANGES)


def test_retention_preserves_current_state(spark, as_if_large):
    retained_rows = collect_rows(
        apply_retention(create_bronze_df(spark), VERSIONING, keep_from=F.lit(3))
    )
    assert len(retained_rows) < len(CHANGES) / 2
    assert brute_force.current_state(
        row[:4] for row in retained_rows
    ) == brute_force.current_state(CHANGES)
