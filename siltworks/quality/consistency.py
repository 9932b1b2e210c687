"""Consistency checks across source, bronze and silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    to_comparable,
    is_distinct_from,
    quoted,
    quote_identifiers,
    internal_name,
)
from siltworks.functions.cursors import CursorValue, cursor_literal
from siltworks.operators.merge import pair_by_key
from siltworks.operators.scd import (
    END_AT,
    START_AT,
    Versioning,
    filter_sequenced,
    sliced_history,
    version_slices,
)

_LANDED = internal_name("landed")
_DISTINCT = internal_name("distinct")
_ORDERED = internal_name("ordered")
_VERSIONS = internal_name("versions")


def row_balance(bronze: DataFrame, versioning: Versioning) -> DataFrame:
    """Return a one-row breakdown of bronze into unsequenced, duplicate, conflicting, superseded and current counts."""
    row_counts = bronze.groupBy(
        *quote_identifiers(versioning.source_columns(bronze))
    ).agg(F.count("*").alias(_LANDED))
    version_counts = row_counts.groupBy(
        *quote_identifiers(versioning.version_columns)
    ).agg(F.sum(_LANDED).alias(_LANDED), F.count("*").alias(_DISTINCT))
    is_sequenced = column(versioning.sequence).isNotNull().alias(_ORDERED)
    key_counts = version_counts.groupBy(
        *quote_identifiers(versioning.keys), is_sequenced
    ).agg(
        F.sum(_LANDED).alias(_LANDED),
        F.sum(_DISTINCT).alias(_DISTINCT),
        F.count("*").alias(_VERSIONS),
    )
    totals = key_counts.selectExpr(
        f"sum({_LANDED}) AS bronze_rows",
        f"sum({_LANDED}) FILTER (WHERE NOT {_ORDERED}) AS unsequenced",
        f"sum({_LANDED} - {_DISTINCT}) FILTER (WHERE {_ORDERED}) AS repeats",
        f"sum({_DISTINCT} - {_VERSIONS}) FILTER (WHERE {_ORDERED}) AS conflicts",
        f"sum({_VERSIONS} - 1) FILTER (WHERE {_ORDERED}) AS superseded",
        f"count_if({_ORDERED}) AS current_rows",
    )
    return totals.fillna(0)


def find_conflicting_versions(bronze: DataFrame, versioning: Versioning) -> DataFrame:
    """Return versions with conflicting payloads, which indicate that the driving column misses changes."""

    def name_if_conflicting(name: str) -> Column:
        value = to_comparable(bronze, name)
        is_partly_null = F.count(value).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(value) < F.max(value)), name)

    grouped = filter_sequenced(bronze, versioning).groupBy(
        *quote_identifiers(versioning.source_columns(bronze))
    )
    variants = grouped.agg(F.count("*").alias(_LANDED))
    versions = variants.groupBy(*quote_identifiers(versioning.version_columns)).agg(
        F.count("*").alias("variants"),
        F.sum(_LANDED).alias("landed_rows"),
        F.concat_ws(",", *map(name_if_conflicting, versioning.payload(bronze))).alias(
            "differing_columns"
        ),
    )
    return versions.filter("variants > 1")


def detect_drift(
    source: DataFrame,
    changes: DataFrame,
    versioning: Versioning,
    cursor: CursorValue | None,
) -> DataFrame:
    """Return the keys where `source` differs from the current state of `changes`, classified by `finding`.

    `changes` may be bronze or silver. The `source` and `silver` structs hold the two rows, or null for a missing side.
    """
    joined = pair_by_key(
        filter_sequenced(changes, versioning),
        source,
        versioning,
        names=("silver", "source"),
    )
    source_seq, silver_seq = (
        F.col(f"{side}.{quoted(versioning.sequence)}") for side in ("source", "silver")
    )
    drift_type = (
        F.when(F.isnull("source"), "deleted")
        .when(source_seq.isNull(), "unsequenced")
        .when(
            F.lit(True) if cursor is None else source_seq >= cursor_literal(cursor),
            "pending",
        )
        .when(F.isnull("silver"), "missed_insert")
        .when(source_seq > silver_seq, "missed_update")
        .when(source_seq < silver_seq, "silver_ahead")
        .otherwise("silent_change")
    )
    mismatches = joined.filter(
        is_distinct_from(
            to_comparable(joined, "source"), to_comparable(joined, "silver")
        )
    )
    return mismatches.select(
        *quote_identifiers(versioning.keys),
        drift_type.alias("finding"),
        "source",
        "silver",
    )


def find_interval_errors(versions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the SCD type 2 versions that do not end where the key's next version starts.

    Each row includes its `expected_end` and a `fault`: stale_open, inverted, overlap or gap.
    """
    versioning = Versioning(keys, "_start")
    intervals = versions.selectExpr(
        *quote_identifiers(keys), f"{START_AT} AS _start", f"{END_AT} AS _end"
    )
    recomputed = sliced_history(
        intervals, versioning, version_slices(intervals, versioning)
    )
    fault = f"""
        CASE WHEN _end IS NULL THEN 'stale_open'
             WHEN _end <= _start THEN 'inverted'
             WHEN _end > {END_AT} THEN 'overlap'
             ELSE 'gap' END AS fault
    """
    invalid = recomputed.filter(f"_end IS DISTINCT FROM {END_AT}")
    return invalid.selectExpr(
        *quote_identifiers(keys),
        START_AT,
        f"_end AS {END_AT}",
        f"{END_AT} AS expected_end",
        fault,
    )
