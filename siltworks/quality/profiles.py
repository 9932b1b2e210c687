"""Data profiling for table columns and keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    to_comparable,
    quote_identifiers,
    struct_of,
)
from siltworks.operators.scd import Versioning

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_HASH_BUCKETS = 4096


def table_stats(df: DataFrame, versioning: Versioning) -> DataFrame:
    """Return one row with a table's row count, distinct key count and maximum sequence value."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(struct_of(versioning.keys)).alias("key_count"),
        F.max(column(versioning.sequence)).alias("greatest_sequence"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan."""

    def profile_column(name: str) -> Column:
        hashed = F.when(column(name).isNotNull(), F.xxhash64(to_comparable(df, name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    return df.agg(F.array(*map(profile_column, df.columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def find_hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the key values that exceed `min_share` of the rows with a non-null key, with their exact `row_count`.

    The first pass counts rows in a fixed number of hash buckets. A key can only be hot if its bucket exceeds the
    threshold, so the second pass shuffles just those candidates instead of every distinct key.
    """
    non_null_keys = df.select(column(key).alias("key_value")).dropna()
    bucket = F.pmod(F.xxhash64("key_value"), _HASH_BUCKETS)
    bucket_counts = dict(non_null_keys.groupBy(bucket).count().collect())
    threshold = min_share * sum(bucket_counts.values())
    candidates = non_null_keys.filter(
        bucket.isin([idx for idx, count in bucket_counts.items() if count > threshold])
    )
    return (
        candidates.groupBy("key_value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > threshold)
    )


def check_candidate_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row showing whether a key is unique and non-null, and how many rows silver would deduplicate."""
    quoted_names = quote_identifiers(key_columns)
    has_null = " OR ".join(f"{name} IS NULL" for name in quoted_names)
    group_sizes = df.groupBy(*quoted_names).agg(F.count("*").alias("_size"))
    stats = group_sizes.selectExpr(
        "coalesce(sum(_size), 0) AS row_count",
        f"coalesce(sum(_size) FILTER (WHERE {has_null}), 0) AS null_rows",
        "count(*) AS distinct_keys",
        "coalesce(max(_size), 0) AS largest_group",
    )
    num_duplicates = F.col("row_count") - F.col("distinct_keys")
    return stats.withColumns(
        {
            "rows_lost": num_duplicates,
            "usable": (F.col("null_rows") == 0) & (num_duplicates == 0),
        }
    )
