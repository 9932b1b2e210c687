"""Slowly changing dimensions: build current state (Type 1) or full history (Type 2) from ingested changes.

These rules make every result independent of arrival order, batch boundaries and duplicates:

* A version is identified by a key and a non-null sequence value. Keys are compared with null-safe equality.
* Conflicts within a version are resolved by keeping the greatest row in full, comparing columns in table order with
  nulls lowest.
* A version is valid from its sequence value (inclusive) to the key's next sequence value (exclusive).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    to_comparable,
    max_row,
    quoted,
    quote_identifiers,
    internal_name,
)
from siltworks.operators.slices import SLICE_END, Slices, drop_slice_columns

POLLED_AT = "polled_at"
START_AT = "__START_AT"
END_AT = "__END_AT"

_WINNER = internal_name("winner")
_STATE = internal_name("state")


@dataclass(frozen=True)
class Versioning:
    """The key columns of a source table and the sequence column that orders each key's versions."""

    keys: tuple[str, ...]
    sequence: str

    @property
    def version_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, self.sequence]))

    def source_columns(self, changes: DataFrame) -> list[str]:
        """Return the source columns in table order, excluding pipeline metadata."""
        metadata_columns = {POLLED_AT, START_AT, END_AT}.difference(
            self.version_columns
        )
        return [name for name in changes.columns if name not in metadata_columns]

    def payload(self, changes: DataFrame) -> list[str]:
        """Return the source columns other than the keys and sequence, in table order."""
        return [
            name
            for name in self.source_columns(changes)
            if name not in self.version_columns
        ]

    def oldest_first(self, changes: DataFrame) -> list[Column]:
        """Return sort expressions that order a key's rows by ascending sequence, breaking ties by payload."""
        return [
            to_comparable(changes, name)
            for name in [self.sequence, *self.payload(changes)]
        ]

    def newest_row(self, changes: DataFrame, where: Column | None = None) -> Column:
        """Return an aggregate expression for the sequence and payload of a key's latest row."""
        return max_row(changes, [self.sequence, *self.payload(changes)], where)


def filter_sequenced(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the rows with a non-null sequence value."""
    return changes.filter(f"{quoted(versioning.sequence)} IS NOT NULL")


def unsequenced(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the rows with a null sequence value, which cannot be ordered and should be quarantined."""
    return changes.filter(f"{quoted(versioning.sequence)} IS NULL")


def prune_columns(
    changes: DataFrame, versioning: Versioning, required_columns: Sequence[str] | None
) -> DataFrame:
    """Drop payload columns that cannot affect `required_columns`, so they are never read or shuffled.

    Ties are broken in table column order, so only the columns after the last required one can be dropped.
    """
    if required_columns is None:
        return changes
    payload_columns = versioning.payload(changes)
    keep_count = max(
        (i + 1 for i, name in enumerate(payload_columns) if name in required_columns),
        default=0,
    )
    return changes.drop(*payload_columns[keep_count:])


def latest_per_group(
    changes: DataFrame,
    versioning: Versioning,
    group_columns: Sequence[str],
    **metrics: Column,
) -> DataFrame:
    """Return the latest row per key and `group_columns`, with `metrics` aggregated over all rows in each group.

    Partial aggregation reduces each task's output to one row per group before the shuffle, so key skew is not an issue.
    """
    group_keys = list(dict.fromkeys([*versioning.keys, *group_columns]))
    aggregates = (
        metric.alias(name)
        for name, metric in {_WINNER: versioning.newest_row(changes), **metrics}.items()
    )
    latest = (
        filter_sequenced(changes, versioning)
        .groupBy(*quote_identifiers(group_keys))
        .agg(*aggregates)
    )
    output_columns = dict.fromkeys(
        [*versioning.source_columns(changes), *group_columns]
    )
    select_exprs = (
        quoted(name) if name in group_keys else f"{_WINNER}.{quoted(name)}"
        for name in output_columns
    )
    return latest.selectExpr(*select_exprs, *metrics)


def deduplicate(
    changes: DataFrame, versioning: Versioning, **metrics: Column
) -> DataFrame:
    """Return one row per version, with `metrics` aggregated over all of the version's rows."""
    return latest_per_group(changes, versioning, [versioning.sequence], **metrics)


def current_state(
    changes: DataFrame, versioning: Versioning, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each key (SCD Type 1), optionally selecting only the keys and `columns`."""
    state = latest_per_group(
        prune_columns(changes, versioning, columns), versioning, []
    )
    return (
        state
        if columns is None
        else state.selectExpr(*quote_identifiers([*versioning.keys, *columns]))
    )


def version_slices(
    changes: DataFrame, versioning: Versioning, row_count: int | None = None
) -> Slices:
    """Compute slice boundaries on the sequence column for keys whose history is too large for one task."""
    return Slices.sample(
        filter_sequenced(changes, versioning),
        versioning.keys,
        column(versioning.sequence),
        row_count,
    )


def with_validity_intervals(
    df: DataFrame, versioning: Versioning, slices: Slices, order: Sequence[Column]
) -> DataFrame:
    """Add a validity interval from each row's sequence value to that of the key's next row in `order`.

    All but the last row of a version get an empty interval, so one sort both identifies duplicates and finds the
    interval ends.
    """
    sequence = column(versioning.sequence)
    end = F.coalesce(F.lead(sequence).over(slices.window().orderBy(*order)), SLICE_END)
    return slices.label(df, sequence).withColumns({START_AT: sequence, END_AT: end})


def sliced_history(
    changes: DataFrame, versioning: Versioning, slices: Slices
) -> DataFrame:
    """Build the history, keeping its slice columns and partitioning so that subsequent windows avoid a shuffle."""
    if slices.crowded:
        changes = deduplicate(changes, versioning)
    sequenced = filter_sequenced(changes, versioning).selectExpr(
        *quote_identifiers(versioning.source_columns(changes))
    )
    intervals = with_validity_intervals(
        sequenced, versioning, slices, versioning.oldest_first(sequenced)
    )
    return intervals.filter(f"{START_AT} IS DISTINCT FROM {END_AT}")


def history(
    changes: DataFrame,
    versioning: Versioning,
    columns: Sequence[str] | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Return every version (SCD Type 2), optionally only its keys and `columns`, plus `__START_AT` and `__END_AT`."""
    slices = slices or version_slices(changes, versioning)
    versions = drop_slice_columns(
        sliced_history(prune_columns(changes, versioning, columns), versioning, slices)
    )
    if columns is None:
        return versions
    return versions.selectExpr(
        *quote_identifiers([*versioning.keys, *columns]), START_AT, END_AT
    )


def open_versions(versions: DataFrame) -> DataFrame:
    """Return the current rows of a history, without the validity columns."""
    return versions.filter(f"{END_AT} IS NULL").drop(START_AT, END_AT)


def versions_not_ended_before(versions: DataFrame, instant: Column) -> DataFrame:
    """Filter out versions that ended before `instant`, since they cannot affect anything from that point on."""
    return versions.filter(F.isnull(END_AT) | (F.col(END_AT) >= instant))


def valid_at(versions: DataFrame, instant: Column) -> DataFrame:
    """Return the versions that were valid at `instant`."""
    return versions.filter(
        (F.col(START_AT) <= instant)
        & (F.col(END_AT).isNull() | (F.col(END_AT) > instant))
    )


def state_at(changes: DataFrame, versioning: Versioning, instant: Column) -> DataFrame:
    """Compute `valid_at(history(...))`, excluding `__START_AT`, in one aggregation without building the history."""
    sequence = column(versioning.sequence)
    states = filter_sequenced(changes, versioning).groupBy(
        *quote_identifiers(versioning.keys)
    )
    states = states.agg(
        versioning.newest_row(changes, where=sequence <= instant).alias(_STATE),
        F.min(F.when(sequence > instant, sequence)).alias(END_AT),
    )
    flattened = states.filter(f"{_STATE} IS NOT NULL").select(
        *quote_identifiers(versioning.keys), f"{_STATE}.*", END_AT
    )
    return flattened.select(
        *quote_identifiers(versioning.source_columns(changes)), END_AT
    )


def states_at(
    changes: DataFrame, versioning: Versioning, instants: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key, with a struct per named instant holding the version valid at that time, or null."""
    sequence = column(versioning.sequence)
    states = (
        versioning.newest_row(changes, where=sequence <= as_of).alias(name)
        for name, as_of in instants.items()
    )
    return (
        filter_sequenced(changes, versioning)
        .groupBy(*quote_identifiers(versioning.keys))
        .agg(*states)
    )
