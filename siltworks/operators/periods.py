"""Change analysis over SCD Type 2 history, comparing each version with the previous one."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    is_distinct_from,
    quoted,
    quote_identifiers,
    struct_of,
    row_sort_key,
)
from siltworks.operators.scd import (
    END_AT,
    START_AT,
    Versioning,
    prune_columns,
    sliced_history,
    version_slices,
)
from siltworks.operators.slices import Slices


def column_changes(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Build an audit log with one row per version and changed column, with the old and new values as strings."""
    payload_columns = versioning.payload(changes)
    versions, _ = _with_previous(changes, versioning, payload_columns)
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"CAST(_previous.{quoted(name)} AS STRING) AS old_value"),
            F.expr(f"CAST(_compared.{quoted(name)} AS STRING) AS new_value"),
            F.expr(f"_previous.{quoted(name)} <=> _compared.{quoted(name)} AS _same"),
        )
        for name in payload_columns
    )
    later_versions = versions.filter("_previous IS NOT NULL")
    compared = later_versions.select(
        *quote_identifiers(versioning.version_columns), F.inline(F.array(*comparisons))
    )
    return compared.filter("NOT _same").drop("_same")


def tracked_history(
    changes: DataFrame,
    versioning: Versioning,
    tracked: Sequence[str],
    overwritten: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history that starts a new period only when a `tracked` column changes.

    The `overwritten` columns take their values from the period's latest version. The `versions` column holds the
    number of versions in the period.
    """
    versions, slices = _with_previous(
        prune_columns(changes, versioning, [*tracked, *overwritten]),
        versioning,
        tracked,
    )
    period_start = F.when(
        is_distinct_from(F.col("_compared"), F.col("_previous")), F.col(START_AT)
    )
    versions = slices.last_before(
        versions, "_opened_at", period_start, [column(versioning.sequence)]
    )
    periods = versions.groupBy(
        *quote_identifiers(versioning.keys),
        F.coalesce(period_start, "_opened_at").alias("_period"),
    ).agg(
        F.max_by(struct_of([*tracked, *overwritten, END_AT]), START_AT).alias("_last"),
        F.count("*").alias("versions"),
    )
    return periods.select(
        *quote_identifiers(versioning.keys),
        *(f"_last.{quoted(name)}" for name in [*tracked, *overwritten]),
        F.col("_period").alias(START_AT),
        f"_last.{END_AT}",
        "versions",
    )


def state_transitions(
    changes: DataFrame, versioning: Versioning, state_column: str
) -> DataFrame:
    """Return each key's transitions in `state_column`, with `from_state`, `to_state`, `entered_at` and `left_at`."""
    versions, slices = _with_previous(
        prune_columns(changes, versioning, [state_column]), versioning, [state_column]
    )
    transitions = versions.filter(
        is_distinct_from(F.col("_compared"), F.col("_previous"))
    )
    transitions = slices.last_before(
        transitions,
        "_stay",
        struct_of([state_column, START_AT]),
        [column(versioning.sequence)],
    )
    return transitions.filter("_stay IS NOT NULL").selectExpr(
        *quote_identifiers(versioning.keys),
        f"_stay.{quoted(state_column)} AS from_state",
        f"{quoted(state_column)} AS to_state",
        f"_stay.{START_AT} AS entered_at",
        f"{START_AT} AS left_at",
    )


def daily_state_totals(
    versions: DataFrame,
    state_column: str,
    amount_column: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the `row_count` and `total` amount per `day` and state, over the versions valid at the end of that day.

    Each version contributes a positive delta on its start date and a negative delta on its end date. Only the daily
    deltas are shuffled, and the running totals are computed over one row per day and state.
    """
    deltas = F.array(
        F.struct(
            F.col(START_AT).cast("date").alias("_moved_on"), F.lit(1).alias("_sign")
        ),
        F.struct(
            F.col(END_AT).cast("date").alias("_moved_on"), F.lit(-1).alias("_sign")
        ),
    )
    signed_amount = F.when(F.col("_sign") > 0, column(amount_column)).otherwise(
        -column(amount_column)
    )
    daily_deltas = (
        versions.select(quoted(state_column), quoted(amount_column), F.inline(deltas))
        .filter(F.col("_moved_on") <= last_day)
        .groupBy(
            quoted(state_column),
            F.greatest("_moved_on", F.lit(first_day)).alias("_since"),
        )
        .agg(F.sum("_sign").alias("row_count"), F.sum(signed_amount).alias("total"))
    )
    state_window = Window.partitionBy(quoted(state_column)).orderBy("_since")
    running_totals = daily_deltas.withColumns(
        {
            "row_count": F.sum("row_count").over(state_window),
            "total": F.coalesce(F.sum("total").over(state_window), F.lit(0)),
            "_until": F.coalesce(
                F.date_sub(F.lead("_since").over(state_window), 1), F.lit(last_day)
            ),
        }
    )
    days = F.explode(F.sequence("_since", "_until")).alias("day")
    return running_totals.filter("row_count > 0").select(
        days, quoted(state_column), "row_count", "total"
    )


def _with_previous(
    changes: DataFrame, versioning: Versioning, compare_columns: Sequence[str]
) -> tuple[DataFrame, Slices]:
    """Return the sliced history and its slices, adding `compare_columns` as `_compared` and `_previous` structs."""
    slices = version_slices(changes, versioning)
    versions = sliced_history(changes, versioning, slices).withColumn(
        "_compared", row_sort_key(changes, compare_columns)
    )
    return (
        slices.last_before(
            versions, "_previous", F.col("_compared"), [column(versioning.sequence)]
        ),
        slices,
    )
