"""Replay bronze data in ingestion order, processing all polls at once.

Rows are first reduced to one per key and poll, so subsequent window partitions are bounded by the number of
polls regardless of how many rows a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    to_comparable,
    quoted,
    quote_identifiers,
    row_sort_key,
)
from siltworks.operators.scd import (
    POLLED_AT,
    Versioning,
    prune_columns,
    latest_per_group,
    filter_sequenced,
    version_slices,
)
from siltworks.runtime import union_all


def change_feed(bronze: DataFrame, versioning: Versioning) -> DataFrame:
    """Return one row per key and poll in which the key's current row was inserted or updated.

    The output contains the new row's source columns, `polled_at`, `change_type` (insert or update) and the previous
    row as the `replaced` struct.
    """
    poll_window = Window.partitionBy(*quote_identifiers(versioning.keys)).orderBy(
        POLLED_AT
    )
    previous_latest = versioning.newest_row(bronze).over(
        poll_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = latest_per_group(bronze, versioning, [POLLED_AT]).withColumn(
        "replaced", previous_latest
    )
    sort_key = row_sort_key(bronze, [versioning.sequence, *versioning.payload(bronze)])
    upserts = candidates.filter(
        F.isnull("replaced") | (sort_key > to_comparable(candidates, "replaced"))
    )
    return upserts.withColumn(
        "change_type", F.expr("IF(replaced IS NULL, 'insert', 'update')")
    )


def daily_snapshots(
    bronze: DataFrame,
    versioning: Versioning,
    days: Sequence[date],
    columns: Sequence[str],
) -> DataFrame:
    """Return the current state as known at the end of each day, with the keys, `columns` and an `as_of` date."""
    days = sorted(set(days))
    first_day_index = F.lit(None)
    for index, day in reversed(list(enumerate(days))):
        first_day_index = F.when(F.col(POLLED_AT).cast("date") <= day, index).otherwise(
            first_day_index
        )
    # Treat polls that first appear in the same snapshot as a single poll, identified by that day's index.
    bucketed = (
        prune_columns(bronze, versioning, columns)
        .withColumn(POLLED_AT, first_day_index)
        .dropna(subset=[POLLED_AT])
    )

    poll_window = Window.partitionBy(*quote_identifiers(versioning.keys)).orderBy(
        POLLED_AT
    )
    intervals = change_feed(bucketed, versioning).withColumn(
        "_ousted", F.lead(POLLED_AT, 1, len(days)).over(poll_window)
    )
    valid_days = F.slice(
        F.lit(days), F.col(POLLED_AT) + 1, F.col("_ousted") - F.col(POLLED_AT)
    )
    return intervals.select(
        F.explode(valid_days).alias("as_of"),
        *quote_identifiers([*versioning.keys, *columns]),
    )


def poll_outcomes(bronze: DataFrame, versioning: Versioning) -> DataFrame:
    """Return row counts by outcome for each poll, along with the cursor after that poll.

    Each row is compared with the versions from earlier polls and classified as unsequenced, a new key, a known
    version, newer than all known versions, or late-arriving.
    """
    sequence = column(versioning.sequence)
    polled_at = F.col(POLLED_AT)
    ingested = bronze.select(
        *quote_identifiers(versioning.version_columns),
        POLLED_AT,
        F.lit(1).alias("_rows"),
    )
    slices = version_slices(bronze, versioning)
    sequenced = filter_sequenced(ingested, versioning)
    if slices.crowded:
        sequenced = sequenced.groupBy(
            *quote_identifiers(versioning.version_columns), POLLED_AT
        ).agg(F.count("*").alias("_rows"))

    newest_first = [sequence.desc(), polled_at]
    sequenced = slices.least_above(
        slices.label(sequenced, sequence), "_reached_at", polled_at, newest_first
    )
    sequenced = slices.least_of_key(sequenced, "_key_landed_at", polled_at)
    outcome = (
        F.when(F.col("_key_landed_at") == polled_at, "new_key")
        .when(F.min(polled_at).over(slices.window(sequence)) < polled_at, "known")
        .when(F.col("_reached_at") < polled_at, "late")
        .otherwise("newer")
    )
    outcomes = union_all(
        [
            sequenced.select(
                POLLED_AT,
                "_rows",
                quoted(versioning.sequence),
                outcome.alias("_outcome"),
            ),
            ingested.filter(sequence.isNull()).select(
                POLLED_AT, "_rows", F.lit("unsequenced").alias("_outcome")
            ),
        ]
    )
    poll_metrics = outcomes.groupBy(POLLED_AT).agg(
        F.sum("_rows").alias("landed_rows"),
        *(
            F.expr(f"sum(IF(_outcome = '{name}', _rows, 0)) AS {name}_rows")
            for name in ("unsequenced", "new_key", "known", "newer", "late")
        ),
        F.max(sequence).alias("cursor_after"),
    )
    return poll_metrics.withColumn(
        "cursor_after", F.max("cursor_after").over(Window.orderBy(POLLED_AT))
    )
