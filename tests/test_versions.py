"""Test deriving current state (SCD Type 1) and history (SCD Type 2) from change records."""

import random

import pytest
from pyspark.sql import functions as F

from siltworks.operators import scd
from siltworks.operators.polls import change_feed
from siltworks.operators.scd import Versioning
from siltworks.operators.slices import SLICE
from siltworks.runtime import create_small_dataframe
from tests import brute_force
from tests.brute_force import CHANGE_SCHEMA, VERSIONING
from tests.support import assert_rows_equal, collect_rows

CHANGES = brute_force.generate_random_changes(random.Random(1), count=600)


@pytest.fixture
def changes(spark):
    return create_small_dataframe(spark, CHANGES, CHANGE_SCHEMA)


def test_current_state_matches_brute_force(changes):
    assert_rows_equal(
        scd.current_state(changes, VERSIONING), brute_force.current_state(CHANGES)
    )


def test_history_matches_brute_force(changes):
    assert_rows_equal(scd.history(changes, VERSIONING), brute_force.history(CHANGES))


@pytest.mark.parametrize("copies", [0, 400])
def test_splitting_hot_key_preserves_history(spark, as_if_large, copies):
    rows = CHANGES + [(0, "copy", 1, 20)] * copies
    changes = create_small_dataframe(spark, rows, CHANGE_SCHEMA)
    assert scd.version_slices(changes, VERSIONING).has_hot_keys
    assert_rows_equal(scd.history(changes, VERSIONING), brute_force.history(rows))


def test_hot_key_slice_size_is_bounded(spark):
    changes = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "id AS seq"
    )
    sliced_df = scd.version_slices(changes, VERSIONING).label(changes, F.col("seq"))
    assert (
        sliced_df.groupBy("id", SLICE).count().agg(F.max("count")).first()[0] < 60_000
    )


def test_sequence_ties_are_broken_by_greatest_full_row(spark):
    tie_cases = {
        "null is lowest": [(None, 9), ("", 1)],
        "upper case sorts first": [("B", 9), ("a", 1)],
        "text compares as UTF-8, not UTF-16": [("～", 9), ("\U0001f600", None)],
        "later columns decide last": [("a", None), ("a", -1)],
    }
    rows = [
        (key, *values, 1)
        for key, candidates in enumerate(tie_cases.values())
        for values in candidates
    ]
    assert_rows_equal(
        scd.current_state(
            create_small_dataframe(spark, rows, CHANGE_SCHEMA), VERSIONING
        ),
        rows[1::2],
    )


def test_binary_sequences_compare_unsigned_within_a_composite_key(spark):
    rows = [(1, 1, b"\x80\x00"), (1, 1, b"\x7f\xff"), (1, 2, b"\x00\x01")]
    changes = create_small_dataframe(spark, rows, "id int, line int, version binary")
    expected = [
        (*rows[0], b"\x80\x00", None),
        (*rows[1], b"\x7f\xff", b"\x80\x00"),
        (*rows[2], b"\x00\x01", None),
    ]
    assert_rows_equal(
        scd.history(changes, Versioning(("id", "line"), "version")), expected
    )


def test_payload_supports_map_and_variant_columns(spark):
    payload = ["map('n', id) AS tags", "parse_json(string(id)) AS extra"]
    changes = spark.range(3).selectExpr("0 AS id", *payload, "1 AS seq")
    for transform in (scd.current_state, scd.history):
        assert_rows_equal(
            transform(changes, VERSIONING).selectExpr("tags.n", "to_json(extra)"),
            [(2, "2")],
        )
    feed_df = change_feed(
        changes.withColumn(scd.POLLED_AT, F.expr("tags.n * 2 % 3")), VERSIONING
    )
    assert_rows_equal(
        feed_df.selectExpr("tags.n", "replaced.tags.n AS replaced"), [(0, None), (2, 0)]
    )


def test_current_state_selects_same_rows_with_column_projection(changes):
    expected = [row[:2] for row in brute_force.current_state(CHANGES)]
    assert_rows_equal(scd.current_state(changes, VERSIONING, ["name"]), expected)


@pytest.mark.parametrize("instant", [-1, 17, 39])
def test_point_in_time_state_matches_brute_force(changes, instant):
    expected = [
        (*row, end)
        for *row, start, end in brute_force.history(CHANGES)
        if start <= instant and (end is None or instant < end)
    ]
    assert_rows_equal(scd.state_at(changes, VERSIONING, F.lit(instant)), expected)
    assert_rows_equal(
        scd.valid_at(scd.history(changes, VERSIONING), F.lit(instant)).drop(
            scd.START_AT
        ),
        expected,
    )


def test_every_row_is_either_sequenced_or_unsequenced(changes):
    sequenced_df = scd.filter_sequenced(changes, VERSIONING)
    unsequenced_df = scd.unsequenced(changes, VERSIONING)
    assert_rows_equal(sequenced_df.union(unsequenced_df), CHANGES)
    assert {row[-1] for row in collect_rows(unsequenced_df)} == {None}
