"""Quantiles of integer columns, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.columns import column, quoted, struct_of
from siltworks.operators.joins import lookup_join
from siltworks.runtime import materialize, create_small_dataframe, union_all

HISTOGRAM_BINS = 50_000
# Keeps the rank error of a KLL sketch below 0.05%.
SKETCH_SIZE = 8192


def exact_median(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    bins: int = HISTOGRAM_BINS,
    **metrics: Column,
) -> DataFrame:
    """Compute the exact `median` of a non-null integer column per group, along with the aggregates in `metrics`.

    Spark's built-in `median` holds all of a group's values in one task. Instead, each pass builds a histogram with
    at most `bins` bins and narrows the search to the bin containing the middle rank, until a single value remains.
    """
    df, input_metrics = materialize(
        df.withColumn("_group", struct_of(group_columns)).drop(*group_columns)
    )
    group_stats = df.groupBy("_group").agg(
        F.count("*").alias("_inside"),
        F.min(column(value_column)).alias("_low"),
        F.max(column(value_column)).alias("_high"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    group_stats, _ = materialize(group_stats)
    middle_ranks = "posexplode(array_distinct(array((_inside + 1) DIV 2, _inside DIV 2 + 1))) AS (_middle, _rank)"
    search_ranges = group_stats.selectExpr(
        "_group", "_inside", "_low", "_high", middle_ranks
    )

    converged, pending = [], True
    while pending:
        candidates = lookup_join(
            df, search_ranges, ["_group"], "inner", row_count=input_metrics["rows"]
        )
        narrowed = _narrow_search_ranges(candidates, value_column, bins)
        search_ranges, search_metrics = materialize(
            narrowed, unfinished=F.count_if(F.expr("_low < _high"))
        )
        converged.append(search_ranges.filter("_low = _high"))
        search_ranges = search_ranges.filter("_low < _high")
        pending = search_metrics["unfinished"]

    medians = union_all(converged).groupBy("_group").agg(F.avg("_low").alias("median"))
    return group_stats.join(medians, "_group").select("_group.*", *metrics, "median")


def _narrow_search_ranges(
    candidates: DataFrame, value_column: str, bins: int
) -> DataFrame:
    """Narrow each search range to the bin containing its `_rank`, and make the rank relative to that bin."""
    value_column = quoted(value_column)
    search_keys = ["_group", "_middle"]
    bin_width = f"IF(_inside <= {bins}, 1, (_high - _low) DIV {bins} + 1)"
    histogram = (
        candidates.filter(f"{value_column} BETWEEN _low AND _high")
        .groupBy(
            *search_keys,
            "_rank",
            F.expr(f"({value_column} - _low) DIV {bin_width} AS _bin"),
        )
        .agg(
            F.count("*").alias("_inside"),
            F.min(value_column).alias("_low"),
            F.max(value_column).alias("_high"),
        )
    )
    rank_offset = F.sum("_inside").over(
        Window.partitionBy(*search_keys).orderBy("_bin")
    ) - F.col("_inside")
    return (
        histogram.withColumn("_rank", F.col("_rank") - rank_offset)
        .filter("_rank BETWEEN 1 AND _inside")
        .drop("_bin")
    )


def equi_depth_ranges(df: DataFrame, value_column: str, range_count: int) -> DataFrame:
    """Split an integer column into `range_count` ranges with roughly equal row counts, regardless of value gaps.

    `lower_bound` is exclusive, `upper_bound` is inclusive, and the outermost bounds are null. Bounds are actual
    column values, and `row_count` is exact. The result is empty if the column has no non-null values.
    """
    spark = df.sparkSession
    schema = "range_no int, lower_bound bigint, upper_bound bigint"
    values = df.select(column(value_column).cast("long").alias("_value")).dropna()
    if values.isEmpty():
        return create_small_dataframe(spark, [], f"{schema}, row_count bigint")

    sketch = values.agg(F.kll_sketch_agg_bigint("_value", SKETCH_SIZE).alias("_sketch"))
    probabilities = F.expr(
        f"array({', '.join(f'{i / range_count}D' for i in range(1, range_count + 1))})"
    )
    bounds = sketch.select(
        F.kll_sketch_get_quantile_bigint("_sketch", probabilities)
    ).first()[0][:-1]
    ranges = create_small_dataframe(
        spark, zip(range(1, range_count + 1), [None, *bounds], [*bounds, None]), schema
    )
    row_counts = values.groupBy(F.expr(_range_number(bounds, 1)).alias("range_no")).agg(
        F.count("*").alias("row_count")
    )
    return ranges.join(row_counts, "range_no", "left").fillna({"row_count": 0})


def _range_number(bounds: Sequence[int], first_range: int) -> str:
    """Build a nested SQL `IF` expression that binary searches the sorted upper bounds for the range of `_value`."""
    if not bounds:
        return str(first_range)
    mid = len(bounds) // 2
    lower = _range_number(bounds[:mid], first_range)
    upper = _range_number(bounds[mid + 1 :], first_range + mid + 1)
    return f"IF(_value <= {bounds[mid]}L, {lower}, {upper})"
