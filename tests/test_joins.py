"""Tests for lookup and temporal joins, checked against nested-loop implementations."""

import random

import pytest
from pyspark.sql import functions as F

from siltworks.operators.joins import sampling_hash, lookup_join, row_hash, anti_join
from siltworks.operators.scd import END_AT, START_AT
from siltworks.operators.slices import SLICE, Slices
from siltworks.operators.temporal_joins import join_as_of, join_overlapping
from siltworks.runtime import create_small_dataframe
from tests import brute_force
from tests.brute_force import CHANGE_SCHEMA, VERSIONING
from tests.support import assert_rows_equal, get_query_plan, session_settings

OPEN_INTERVAL_END = float("inf")
CHANGES = brute_force.generate_random_changes(random.Random(3), count=300, keys=20)
FACTS = [
    (key, event_time)
    for key, _, _, event_time in brute_force.generate_random_changes(
        random.Random(4), count=300
    )
]

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def changes(spark):
    return create_small_dataframe(spark, CHANGES, CHANGE_SCHEMA)


@pytest.fixture
def facts(spark):
    return create_small_dataframe(spark, FACTS, "id bigint, at bigint")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_does_not_drop_or_duplicate_facts(spark, facts, how):
    names = {key: f"name {key}" for key in range(10)}
    dimension_df = create_small_dataframe(
        spark, [*names.items(), (None, "nobody")], "id bigint, name string"
    )
    expected = [
        (key, event_time, names.get(key))
        for key, event_time in FACTS
        if how == "left" or key in names
    ]
    assert_rows_equal(lookup_join(facts, dimension_df, ["id"], how), expected)


@pytest.mark.parametrize(("dimension_rows", "is_salted"), [(10, False), (10**7, True)])
def test_lookup_join_salts_only_when_dimension_exceeds_broadcast_threshold(
    spark, facts, dimension_rows, is_salted
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_query_plan(
            lookup_join(
                facts,
                spark.range(dimension_rows).selectExpr("id", "-id AS code"),
                ["id"],
            )
        )
    assert (SLICE in plan, "SortMergeJoin" in plan) == (is_salted, is_salted)


def test_duplicate_facts_are_distributed_across_slices(spark):
    duplicates_df = spark.range(4000, numPartitions=40).selectExpr(
        "1 AS id", "'same' AS name"
    )
    sliced_df = Slices.sample(duplicates_df, ["id"], sampling_hash()).label(
        duplicates_df, row_hash(duplicates_df)
    )
    assert sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] <= 600


def test_as_of_join_matches_version_valid_at_event_time(facts, changes):
    versions = [
        version for version in brute_force.history(CHANGES) if version[0] is not None
    ]

    def lookup_as_of(key, event_time):
        key_versions = (
            version
            for version in versions
            if version[0] == key and event_time is not None
        )
        matches = (
            (amount, start)
            for *_, amount, _, start, end in key_versions
            if start <= event_time < (end or OPEN_INTERVAL_END)
        )
        return next(matches, (None, None))

    expected = [
        (key, event_time, *lookup_as_of(key, event_time)) for key, event_time in FACTS
    ]
    assert_rows_equal(
        join_as_of(facts, changes, VERSIONING, F.col("at"), ["amount"]), expected
    )


def test_as_of_join_returns_null_in_history_gap(spark):
    versions = [(1, "before", 0, 10, 10, 20), (1, "after", 0, 30, 30, None)]
    history_df = create_small_dataframe(
        spark, versions, f"{CHANGE_SCHEMA}, {START_AT} bigint, {END_AT} bigint"
    )
    facts_df = create_small_dataframe(
        spark, [(1, 19), (1, 20), (1, 30)], "id bigint, at bigint"
    )
    joined_df = join_as_of(facts_df, history_df, VERSIONING, F.col("at"), ["name"])
    assert_rows_equal(
        joined_df.select("at", "name"), [(19, "before"), (20, None), (30, "after")]
    )


@pytest.mark.parametrize("block_size", [3, 100])
def test_overlap_join_splits_intervals_at_version_boundaries(
    spark, changes, block_size
):
    rng = random.Random(5)
    intervals = [
        (key, ts, rng.choice([None, ts + 1, ts + 9]))
        for key, ts in FACTS
        if ts is not None
    ]
    intersections = (
        (
            key,
            max(start, valid_from),
            min(end or OPEN_INTERVAL_END, valid_to or OPEN_INTERVAL_END),
            name,
        )
        for key, start, end in intervals
        for version_key, name, _, _, valid_from, valid_to in brute_force.history(
            CHANGES
        )
        if key is not None and key == version_key
    )
    expected = [
        (key, start, None if end == OPEN_INTERVAL_END else end, name)
        for key, start, end, name in intersections
        if start < end
    ]
    intervals_df = create_small_dataframe(
        spark, intervals, f"id bigint, {START_AT} bigint, {END_AT} bigint"
    )
    assert_rows_equal(
        join_overlapping(intervals_df, changes, VERSIONING, ["name"], block_size),
        expected,
    )


def test_anti_join_uses_exact_null_safe_comparison(spark):
    existing_df = create_small_dataframe(
        spark, [(None, None), (1, "a"), (1, "a")], "id int, name string"
    )
    new_rows = [(None, ""), (1, "A"), (1, "a ")]
    assert_rows_equal(
        anti_join(
            create_small_dataframe(spark, new_rows, existing_df.schema).union(
                existing_df
            ),
            existing_df,
        ),
        new_rows,
    )
