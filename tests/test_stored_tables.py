"""Test atomic writes to stored tables and shuffle-free reads of large keyed tables."""

import os

import pytest
from pyspark.errors import SparkRuntimeException

from siltworks.errors import ConcurrentWriteError, MissingTableError
from siltworks.operators.merge import SIGN
from siltworks.runtime import create_small_dataframe
from siltworks.tables.keyed import KeyedTable
from siltworks.tables.stored import StoredTable
from tests.support import (
    assert_rows_equal,
    get_downstream_operators,
    get_query_plan,
    session_settings,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable.open(spark, os.path.relpath(tmp_path / "it's a table"))


def test_reading_missing_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_table_can_be_replaced_by_query_over_itself(spark, table):
    first = table.replace(spark.range(2))
    second = first.replace(first.read().selectExpr("id + 10 AS id"))
    assert_rows_equal(table.latest().read(), [(10,), (11,)])
    assert_rows_equal(first.read(), [(0,), (1,)])
    assert second.unused_folders() == [
        f"{table.folder}/data/{first.parts[0]['folder']}"
    ]


def test_failed_write_preserves_previous_version(spark, table):
    stored = table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        stored.replace(
            spark.range(8).selectExpr(
                "IF(id = 7, raise_error('staged failure'), id) AS id"
            )
        )
    assert_rows_equal(table.latest().read(), [(0,), (1,)])


def test_write_from_stale_version_raises_concurrent_write_error(spark, table):
    table.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5))
    assert table.latest().row_count == 1


def test_replace_partitions_preserves_other_partitions(spark, table):
    def create_df(*rows):
        return create_small_dataframe(spark, rows, "day string, figure int")

    stored = table.replace_partitions(
        create_df(("a", 1), ("b", 1), ("c", 1)), "day", ["a", "b", "c"]
    )
    assert_rows_equal(
        stored.replace_partitions(create_df(("b", 2)), "day", ["b", "c"]).read(),
        [("a", 1), ("b", 2)],
    )


def test_published_view_exposes_rows_and_comment(spark, table):
    comment = "It's a \\ comment."
    table.replace(spark.range(2), comment=comment).publish("default.published_numbers")
    assert_rows_equal(spark.table("default.published_numbers"), [(0,), (1,)])
    assert spark.catalog.getTable("default.published_numbers").description == comment


def test_latest_patch_takes_precedence(spark, table):
    def create_changes(*rows):
        return create_small_dataframe(spark, rows, f"id int, name string, {SIGN} int")

    base_df = create_changes((1, "a", 1), (2, "b", 1), (None, "n", 1)).drop(SIGN)
    keyed = KeyedTable.open(spark, table.folder).replace(base_df, identity=["id"])
    keyed = keyed.patch(
        create_changes(
            (1, "a", -1), (1, "a2", 1), (2, "b", -1), (None, "n", -1), (None, "n2", 1)
        )
    )
    keyed = keyed.patch(create_changes((1, "a2", -1), (2, "b2", 1)))
    assert_rows_equal(keyed.read(), [(2, "b2"), (None, "n2")])
    assert keyed.row_count == 2
    assert_rows_equal(
        keyed.changes_since(keyed.version - 1), [(1, "a2", -1), (2, "b2", 1)]
    )
    assert keyed.changes_since(0) is None

    keyed.widen(keyed.schema.add("added", "date")).publish("default.published_names")
    assert_rows_equal(
        spark.table("default.published_names"), [(2, "b2", None), (None, "n2", None)]
    )


def test_empty_table_can_be_published(spark, table):
    table.reset(spark.range(1).schema).publish("default.published_nothing")
    assert spark.table("default.published_nothing").dtypes == [("id", "bigint")]
    assert_rows_equal(spark.table("default.published_nothing"), [])


@pytest.mark.parametrize("shuffle_partitions", ["4", "40"])
def test_key_lookup_does_not_shuffle_or_sort_bucketed_base(
    spark, table, as_if_large, shuffle_partitions
):
    keyed = KeyedTable.open(spark, table.folder).replace(
        spark.range(1000), expected_rows=1000, identity=["id"]
    )
    keyed = keyed.patch(
        spark.range(999, 1001).selectExpr("id", f"IF(id < 1000, -1, 1) AS {SIGN}")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
        matched_df = keyed.rows_matching(spark.range(998, 1002))
        assert not {"Exchange", "Sort"} & set(
            get_downstream_operators(get_query_plan(matched_df), "Bucketed: true")
        )
        assert_rows_equal(matched_df, [(998,), (1000,)])
