"""Null-safe and skew-aware equi-joins."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    all_sortable,
    column,
    to_comparable,
    quote_identifiers,
    internal_name,
)
from siltworks.operators.slices import SLICE, Slices

_MATCH = internal_name("match")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys` and an optional extra `condition`, keeping the left side's key columns.

    Disable `nulls_match` when either side is known to have no null keys: null-safe equality cannot use bucketing.
    """
    value_cols = quote_identifiers(name for name in right.columns if name not in keys)
    keys_match = _join_condition(left, keys, nulls_match)
    on = keys_match if condition is None else keys_match & condition
    joined = left.join(
        right.select(*_aliased_join_keys(right, keys), *value_cols), on, how
    )
    return joined.drop(*(f"{_MATCH}{i}" for i in range(len(keys))))


def semi_join(left: DataFrame, right: DataFrame, nulls_match: bool = True) -> DataFrame:
    """Semi join on all columns of `right`. Duplicates in `right` are not shuffled."""
    return _filter_join(left, right, right.columns, "semi", nulls_match)


def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Null-safe anti join on all columns of `left`. `right` may have extra columns and any number of duplicates."""
    return _filter_join(left, right, left.columns, "anti", nulls_match=True)


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows evenly and separates exact duplicates in different partitions.

    The hash is independent of row order, so it is stable across task retries.
    """
    sortable_cols = quote_identifiers(
        name for name in df.columns if all_sortable(df, [name])
    )
    return F.expr(f"xxhash64({', '.join(['spark_partition_id()', *sortable_cols])})")


def sampling_hash() -> Column:
    """Return a hash for sampling that has the same distribution as `row_hash` but reads no columns."""
    return F.expr("xxhash64(monotonically_increasing_id())")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Left, inner or semi join potentially skewed facts to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise, hot keys in the facts are salted. If the facts
    are expensive to compute, pass a cheaper table with the same key distribution as `sample_from`, such as their
    upstream bronze table. `row_count` is the size of the sampled table. Null keys never match.
    """
    sample_source = facts if sample_from is None else sample_from
    slices = (
        Slices(tuple(keys))
        if _fits_broadcast(dimension)
        else Slices.sample(sample_source, keys, sampling_hash(), row_count)
    )
    if slices.has_hot_keys:
        joined = slices.label(facts, row_hash(facts)).join(
            slices.replicate(dimension), [*keys, SLICE], how
        )
    else:
        joined = facts.join(dimension, list(keys), how)
    dimension_cols = [name for name in dimension.columns if name not in keys]
    return joined.selectExpr(*quote_identifiers([*facts.columns, *dimension_cols]))


def _fits_broadcast(df: DataFrame) -> bool:
    """The planner's own test: its size estimate against `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    distinct_keys = right.select(*_aliased_join_keys(right, keys)).distinct()
    return left.join(distinct_keys, _join_condition(left, keys, nulls_match), how)


def _aliased_join_keys(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [to_comparable(df, key).alias(f"{_MATCH}{i}") for i, key in enumerate(keys)]


def _join_condition(df: DataFrame, keys: Sequence[str], nulls_match: bool) -> Column:
    pairs = (
        (to_comparable(df, key), column(f"{_MATCH}{i}")) for i, key in enumerate(keys)
    )
    return reduce(
        and_,
        (
            left.eqNullSafe(right) if nulls_match else left == right
            for left, right in pairs
        ),
    )
