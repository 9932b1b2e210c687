"""Prefix sums within groups that may be far too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def exclusive_prefix_sum(value: str | Column, window: WindowSpec) -> Column:
    """Return the sum of `value` over the preceding rows of an ordered window."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, value: Column, group: str, order: Sequence[str]
) -> DataFrame:
    """Add column `name` with the sum of `value` over the preceding rows in each group.

    `df` must have a `stretch` column that is non-decreasing along `order` and splits each group into chunks of bounded
    size. Rows are summed within their chunk, so the group-level window only processes one total per chunk.
    """
    chunk_totals = df.groupBy(group, "stretch").agg(F.sum(value).alias("total"))
    offset = exclusive_prefix_sum("total", Window.partitionBy(group).orderBy("stretch"))
    with_offsets = df.join(
        chunk_totals.select(group, "stretch", offset.alias("stretch_base")),
        [group, "stretch"],
    )
    local_sum = exclusive_prefix_sum(
        value, Window.partitionBy(group, "stretch").orderBy(*order)
    )
    return with_offsets.withColumn(name, F.col("stretch_base") + local_sum).drop(
        "stretch", "stretch_base"
    )
