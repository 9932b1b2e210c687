"""Test merging batches and snapshots into stored silver tables."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siltworks.errors import ConfigurationError
from siltworks.operators.merge import change_actions
from siltworks.operators.scd import Versioning
from siltworks.runtime import create_small_dataframe
from siltworks.tables import keyed
from siltworks.tables.lake import Lake
from siltworks.tables.silver import SilverSpec
from tests import brute_force
from tests.brute_force import CHANGE_SCHEMA, VERSIONING
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_rows_equal,
    collect_rows,
    session_settings,
)

REFERENCE_BY_SCD_TYPE = {1: brute_force.current_state, 2: brute_force.history}
INITIAL_ROWS = [(key, "first", 0, 10) for key in range(40)]

parametrize_scd_types = pytest.mark.parametrize("scd_type", REFERENCE_BY_SCD_TYPE)


@pytest.fixture
def batch(spark):
    return lambda rows: create_small_dataframe(spark, rows, CHANGE_SCHEMA).coalesce(2)


@pytest.fixture
def built(spark, batch):
    def build_silver_table(scd_type, rows):
        silver = Lake.scratch(spark).silver("things", SilverSpec(VERSIONING, scd_type))
        silver.rebuild(batch(rows))
        return silver

    return build_silver_table


@parametrize_scd_types
@pytest.mark.parametrize("tuning", [{}, LARGE_TABLE_SETTINGS], ids=["small", "large"])
@settings(max_examples=3)
@given(seed=st.integers())
def test_merge_matches_full_rebuild_regardless_of_batching_order_or_replay(
    spark, batch, scd_type, tuning, seed
):
    rng = random.Random(seed)
    batches = [
        brute_force.generate_random_changes(rng, size, keys=150)
        for size in (600, *rng.sample([9, 20, 300], 3))
    ]
    batches.append(rng.choice(batches[1:]))
    silver = Lake.scratch(spark).silver("things", SilverSpec(VERSIONING, scd_type))
    with session_settings(spark, tuning):
        for batch_id, rows in enumerate(batches):
            assert silver.merge(batch(rows), batch_id) == len(rows)
        expected = REFERENCE_BY_SCD_TYPE[scd_type](
            row for rows in batches for row in rows
        )
        assert_rows_equal(silver.read(), expected)
    assert silver.stored().row_count == len(expected)


@parametrize_scd_types
def test_upsert_returns_only_removed_and_added_rows(
    built, batch, as_if_large, scd_type
):
    rng = random.Random(2)
    initial = brute_force.generate_random_changes(rng, 500)
    updates = brute_force.generate_random_changes(rng, 200)
    before = set(REFERENCE_BY_SCD_TYPE[scd_type](initial))
    after = set(REFERENCE_BY_SCD_TYPE[scd_type](initial + updates))
    silver = built(scd_type, initial)
    expected_changes = [(*row, -1) for row in before - after] + [
        (*row, 1) for row in after - before
    ]
    assert_rows_equal(silver.upsert(batch(updates)), expected_changes)
    assert_rows_equal(silver.upsert(batch(updates)), [])


def test_small_batches_do_not_rewrite_base_until_patch_limit_is_exceeded(
    built, batch, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PATCHES", 2)
    silver = built(1, INITIAL_ROWS)
    updates = [(0, "later", 0, 11 + i) for i in range(3)]
    [base], base_unchanged = silver.stored().parts, []
    for batch_id, update in enumerate(updates):
        silver.merge(batch([update]), batch_id)
        base_unchanged.append(silver.stored().parts[0] == base)
    assert base_unchanged == [True, True, False]
    assert_rows_equal(silver.read(), [updates[-1], *INITIAL_ROWS[1:]])


def test_each_unsequenced_row_is_quarantined_once(built, batch):
    first = [(1, "a", 1, 1), *[(2, "copy", 1, None)] * 2]
    second = [(3, "c", 1, None)]
    silver = built(1, first + second)
    for rows, batch_id in [(first, 0), (first, 0), (second, 1), (second, 1)]:
        silver.merge(batch(rows), batch_id)
    assert_rows_equal(silver.quarantine().read(), first[1:] + second)


@parametrize_scd_types
def test_column_names_support_special_characters(spark, lake, scd_type):
    columns = ["List No.", "na`me", "Größe", "Changed On"]
    silver = lake.silver(
        "../odd name*", SilverSpec(Versioning((columns[0],), columns[-1]), scd_type)
    )
    for batch_id, rows in enumerate(
        [INITIAL_ROWS, [(0, "later", 0, 11)], [(0, "late", 0, 9), (40, "new", 0, 1)]]
    ):
        silver.merge(
            create_small_dataframe(spark, rows, CHANGE_SCHEMA).toDF(*columns), batch_id
        )
    assert silver.current().columns == columns
    assert_rows_equal(
        silver.current(), [(0, "later", 0, 11), (40, "new", 0, 1), *INITIAL_ROWS[1:]]
    )


@parametrize_scd_types
def test_sequence_column_can_be_part_of_key(lake, batch, scd_type):
    silver = lake.silver(
        "journal", SilverSpec(Versioning(("seq", "id"), "seq"), scd_type)
    )
    updates = [(0, "greater", 0, 10), (0, "next", 0, 11)]
    for batch_id, rows in enumerate([INITIAL_ROWS, updates]):
        silver.merge(batch(rows), batch_id)
    assert_rows_equal(silver.current(), updates + INITIAL_ROWS[1:])


def test_resync_updates_table_to_match_snapshot(built, batch):
    unchanged_row = (1, "same", 0, 5)
    retained_row = (4, "kept", 0, 5)
    silver = built(
        1, [unchanged_row, (2, "newer", 0, 5), (3, "gone", 0, 5), retained_row]
    )
    snapshot_df = batch(
        [
            unchanged_row,
            (2, "older", None, 4),
            (4, "no sequence", 0, None),
            (None, "new", 0, 1),
        ]
    )
    expected_actions = [
        (2, "older", None, 4, "update"),
        (3, "gone", 0, 5, "delete"),
        (None, "new", 0, 1, "insert"),
    ]
    assert_rows_equal(
        change_actions(silver.resync(snapshot_df), VERSIONING.keys), expected_actions
    )
    assert_rows_equal(
        silver.read(),
        [unchanged_row, (2, "older", None, 4), retained_row, (None, "new", 0, 1)],
    )
    assert_rows_equal(silver.resync(snapshot_df), [])


def test_deleted_key_stays_closed_for_late_rows_and_reopens_for_newer_rows(
    built, batch
):
    silver = built(
        2,
        [
            (1, "stays", 0, 10),
            (2, "gone", 0, 10),
            (3, "returns", 0, 10),
            (4, "early", 0, 30),
        ],
    )
    snapshot_df = batch([(1, "stays", 0, 10)])
    assert len(collect_rows(silver.close_deleted(snapshot_df, F.lit(20)))) == 6
    assert_rows_equal(silver.close_deleted(snapshot_df, F.lit(25)), [])

    silver.upsert(batch([(2, "late", 0, 15), (2, "gone", 0, 10), (3, "back", 0, 22)]))
    expected_intervals = [
        (1, 10, None),
        (2, 10, 15),
        (2, 15, 20),
        (3, 10, 20),
        (3, 22, None),
        (4, 30, 30),
    ]
    assert Counter(
        (row[0], *row[-2:]) for row in collect_rows(silver.read())
    ) == Counter(expected_intervals)


def test_rejects_operations_incompatible_with_scd_type(lake, batch):
    df = batch(INITIAL_ROWS)
    scd1_table, scd2_table = (
        lake.silver("things", SilverSpec(VERSIONING, scd_type)) for scd_type in (1, 2)
    )
    scd2_table.rebuild(df)
    with pytest.raises(ConfigurationError, match="type 1"):
        scd2_table.resync(df)
    with pytest.raises(ConfigurationError, match="rebuilt first"):
        scd1_table.upsert(df)
