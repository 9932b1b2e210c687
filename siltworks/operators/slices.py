"""Window operations that stay parallel under key skew.

A window partitioned by key processes each key in a single task. `Slices` samples the input, detects hot keys that
are too large for one task, and splits each into ranges (slices) of roughly equal size. Windows then run per key and
slice, and values needed from the key's other slices come from a summary with one row per slice.

Sampling only determines the slice boundaries, which never affect the results. If there are no hot keys, nothing
is split and the plan is a regular window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.functions.columns import column, quoted, quote_identifiers, internal_name
from siltworks.runtime import tuning

SLICE = internal_name("slice")
SLICE_END = internal_name("slice_end")
# Keys that are not split all use slice number 0.
IS_SLICED = f"{SLICE} > 0"

SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 16
# Caps the sample, boundaries and per-slice summaries regardless of input size, so they are safe to broadcast.
MAX_SLICES = 16_384

_HOT_KEY = internal_name("hot")
_POSITION = internal_name("at")
_BOUNDARIES = internal_name("cuts")
_HAS_HEAVY_TIES = internal_name("crowded")
_FIRST_SLICE = internal_name("first_slice")
_PASSED = internal_name("passed")
_SUMMARY = internal_name("summary")
_CARRIED = internal_name("carried")
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FOLLOWING_FRAME = (1, Window.unboundedFollowing)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the hot keys of a table.

    `cuts` holds one row of boundaries per hot key, or is None if there are no hot keys. `crowded` indicates that
    many rows share the same key and position. No boundary can separate them, so the caller should aggregate them first.
    """

    keys: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    crowded: bool = False

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position: Column,
        row_count: int | None = None,
    ) -> Self:
        """Sample `df` to choose slice boundaries on `position`. Each boundary is a value that occurs for its key.

        Pass a known or estimated `row_count` to avoid counting the input.
        """
        spark, keys = df.sparkSession, tuple(keys)
        row_count = df.count() if row_count is None else row_count
        slice_count = min(
            SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
            MAX_SLICES,
        )
        rows_per_slice = max(
            tuning(spark, "minSliceRows"), math.ceil(row_count / slice_count)
        )
        if row_count < 2 * rows_per_slice:
            return cls(keys)

        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        hot_keys = (
            df.select(
                *(column(key).alias(f"{_HOT_KEY}{i}") for i, key in enumerate(keys)),
                position.alias(_POSITION),
            )
            .sample(stride / rows_per_slice, seed=0)
            .groupBy(*(f"{_HOT_KEY}{i}" for i in range(len(keys))))
            .agg(F.sort_array(F.collect_list(_POSITION)).alias(_BOUNDARIES))
            .filter(f"size({_BOUNDARIES}) >= {2 * stride}")
            .withColumn(
                _BOUNDARIES,
                F.expr(
                    f"transform(sequence({stride}, size({_BOUNDARIES}) - 1, {stride}), i -> {_BOUNDARIES}[i])"
                ),
            )
            .withColumn(
                _HAS_HEAVY_TIES,
                F.expr(f"size(array_distinct({_BOUNDARIES})) < size({_BOUNDARIES})"),
            )
            .withColumn(_BOUNDARIES, F.array_distinct(_BOUNDARIES))
        )
        # Collect to the driver so every use sees the same boundaries, even if a sampling task is retried.
        arrow_table = hot_keys.toArrow()
        if not arrow_table.num_rows:
            return cls(keys)
        boundary_counts = pc.list_value_length(arrow_table[_BOUNDARIES]).to_pylist()
        first_slices = pa.array(
            accumulate((count + 1 for count in boundary_counts[:-1]), initial=1),
            pa.int32(),
        )
        schema = StructType([*hot_keys.schema]).add(_FIRST_SLICE, "integer")
        boundaries = spark.createDataFrame(
            arrow_table.append_column(_FIRST_SLICE, first_slices), schema
        )
        return cls(
            keys,
            boundaries,
            max(boundary_counts),
            pc.any(arrow_table[_HAS_HEAVY_TIES]).as_py(),
        )

    @property
    def has_hot_keys(self) -> bool:
        return self.cuts is not None

    def label(self, df: DataFrame, position: Column) -> DataFrame:
        """Add each row's `SLICE` number and `SLICE_END`, the position at which the key's next slice starts."""
        if self.cuts is None:
            return df.selectExpr("*", f"0 AS {SLICE}", f"NULL AS {SLICE_END}")
        joined = self._with_cuts(df).withColumns(
            {_POSITION: position, _PASSED: F.lit(0)}
        )
        # Unroll the binary search so that it stays within whole-stage code generation.
        for step in (1 << bit for bit in reversed(range(self.most_cuts.bit_length()))):
            offset_expr = f"{_PASSED} + IF(get({_BOUNDARIES}, {_PASSED} + {step - 1}) <= {_POSITION}, {step}, 0)"
            joined = joined.withColumn(_PASSED, F.expr(offset_expr))
        return joined.selectExpr(
            *quote_identifiers(df.columns),
            f"coalesce({_FIRST_SLICE} + {_PASSED}, 0) AS {SLICE}",
            f"get({_BOUNDARIES}, {_PASSED}) AS {SLICE_END}",
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every `SLICE` of its key."""
        if self.cuts is None:
            return df.withColumn(SLICE, F.lit(0))
        slice_numbers = f"coalesce(sequence({_FIRST_SLICE}, {_FIRST_SLICE} + size({_BOUNDARIES})), array(0))"
        return self._with_cuts(df).selectExpr(
            *quote_identifiers(df.columns), f"explode({slice_numbers}) AS {SLICE}"
        )

    def window(self, *extra_columns: Column | str) -> WindowSpec:
        """Return a window over labelled rows, partitioned by key, slice and any `extra_columns`."""
        return Window.partitionBy(
            *quote_identifiers(self.keys),
            *([SLICE] if self.has_hot_keys else []),
            *extra_columns,
        )

    def last_before(
        self, df: DataFrame, name: str, value: Column, order: Sequence[Column]
    ) -> DataFrame:
        """Add the last non-null `value` from the key's preceding rows. `order` must match the slice position order."""
        local_last = F.last(value, ignorenulls=True).over(
            self.window().orderBy(*order).rowsBetween(*_PRECEDING_FRAME)
        )
        partial_agg = F.max_by(value, F.struct(*order))
        df = self._carry(
            df,
            partial_agg,
            _last_value,
            _PRECEDING_FRAME,
            summarized=df.filter(value.isNotNull()),
        )
        return df.withColumn(name, F.coalesce(local_last, _CARRIED)).drop(_CARRIED)

    def row_number(
        self, df: DataFrame, name: str, order: Sequence[Column]
    ) -> DataFrame:
        """Add a 1-based row number within each key."""
        local_row_number = (
            F.row_number().over(self.window().orderBy(*order)).cast("long")
        )
        df = self._carry(df, F.count("*"), F.sum, _PRECEDING_FRAME)
        return df.withColumn(
            name, local_row_number + F.coalesce(_CARRIED, F.lit(0))
        ).drop(_CARRIED)

    def least_above(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        descending_order: Sequence[Column],
    ) -> DataFrame:
        """Add the minimum `value` over the key's preceding rows when sorted by position in `descending_order`."""
        local_min = F.min(value).over(
            self.window().orderBy(*descending_order).rowsBetween(*_PRECEDING_FRAME)
        )
        df = self._carry(df, F.min(value), F.min, _FOLLOWING_FRAME)
        return df.withColumn(name, F.least(local_min, _CARRIED)).drop(_CARRIED)

    def least_of_key(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the minimum `value` over all rows of the key."""
        df = self._carry(df, F.min(value), F.min, _FULL_FRAME)
        return df.withColumn(
            name, F.least(F.min(value).over(self.window()), _CARRIED)
        ).drop(_CARRIED)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        join_condition = " AND ".join(
            f"{quoted(key)} <=> {_HOT_KEY}{i}" for i, key in enumerate(self.keys)
        )
        return df.join(F.broadcast(self.cuts), F.expr(join_condition), "left")

    def _carry(
        self,
        df: DataFrame,
        partial_agg: Column,
        combine: Callable[[str], Column],
        frame: tuple[int, int],
        summarized: DataFrame | None = None,
    ) -> DataFrame:
        """Compute `partial_agg` per slice and combine the results over a `frame` of the key's slices as `_CARRIED`."""
        if self.cuts is None:
            return df.withColumn(_CARRIED, F.lit(None))
        summarized = df if summarized is None else summarized
        summaries = (
            summarized.filter(IS_SLICED).groupBy(SLICE).agg(partial_agg.alias(_SUMMARY))
        )
        all_slices = self.cuts.selectExpr(
            _FIRST_SLICE,
            f"explode(sequence({_FIRST_SLICE}, {_FIRST_SLICE} + size({_BOUNDARIES}))) AS {SLICE}",
        )
        cross_slice_window = (
            Window.partitionBy(_FIRST_SLICE).orderBy(SLICE).rowsBetween(*frame)
        )
        combined = all_slices.join(F.broadcast(summaries), SLICE, "left").select(
            SLICE, combine(_SUMMARY).over(cross_slice_window).alias(_CARRIED)
        )
        return df.join(F.broadcast(combined), SLICE, "left")


def drop_slice_columns(df: DataFrame) -> DataFrame:
    return df.drop(SLICE, SLICE_END)


def _last_value(name: str) -> Column:
    return F.last(name, ignorenulls=True)
