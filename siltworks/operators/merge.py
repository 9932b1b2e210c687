"""Merge a batch of changes into a stored current-state (SCD Type 1) or history (SCD Type 2) table.

A merge produces a changelog of signed rows. `SIGN` is -1 for a removed row and +1 for an added row, so an update
produces one of each. Silver tables store these rows to avoid a full rewrite, and downstream aggregates sum them
incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.columns import (
    column,
    to_comparable,
    is_distinct_from,
    quoted,
    quote_identifiers,
    row_sort_key,
    internal_name,
)
from siltworks.operators import scd
from siltworks.operators.joins import join_on
from siltworks.operators.scd import END_AT, START_AT, Versioning
from siltworks.operators.slices import SLICE, Slices, drop_slice_columns
from siltworks.runtime import union_all

SIGN = internal_name("sign")
FIRST_CHANGE = internal_name("first_change")

_OLD = internal_name("old")
_NEW = internal_name("new")
_ROW = internal_name("row")
_NET = internal_name("net")
_IS_STORED = internal_name("is_stored")
_STORED_END = internal_name("stored_end")
_IS_WINNER = internal_name("wins")
_AROUND = internal_name("around")


def merge_state(
    stored: DataFrame, batch: DataFrame, versioning: Versioning
) -> DataFrame:
    """Upsert a batch into the current state and return the result."""
    return scd.current_state(
        _merge_candidates(stored, batch, versioning).drop(_IS_STORED), versioning
    )


def pair_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    versioning: Versioning,
    names: tuple[str, str] = (_OLD, _NEW),
) -> DataFrame:
    """Return the latest stored row and the latest incoming row for each key as two structs. Either may be null."""
    latest_rows = (
        versioning.newest_row(stored, where=F.expr(side))
        for side in (_IS_STORED, f"NOT {_IS_STORED}")
    )
    by_key = _merge_candidates(stored, incoming, versioning).groupBy(
        *quote_identifiers(versioning.keys)
    )
    return by_key.agg(*(row.alias(name) for row, name in zip(latest_rows, names)))


def state_changes(
    stored: DataFrame, batch: DataFrame, versioning: Versioning
) -> DataFrame:
    """Return the signed rows that upsert a batch into the current state. `stored` need only hold the batch's keys."""
    pairs = pair_by_key(stored, scd.filter_sequenced(batch, versioning), versioning)
    upserts = pairs.filter(
        F.isnull(_OLD) | (to_comparable(pairs, _NEW) > to_comparable(pairs, _OLD))
    )
    return _signed_rows(upserts, versioning, stored.columns)


def snapshot_changes(
    stored: DataFrame, snapshot: DataFrame, versioning: Versioning
) -> DataFrame:
    """Return the signed rows that sync the current state to a full source snapshot, even where the snapshot is older.

    A snapshot row with a null sequence value is not applied, but prevents its key from being deleted.
    """
    return _signed_rows(
        _drifted_pairs(stored, snapshot, versioning), versioning, stored.columns
    )


def snapshot_actions(
    stored: DataFrame, snapshot: DataFrame, versioning: Versioning
) -> DataFrame:
    """Return `snapshot_changes` as one row per key: its `action`, the source or deleted `row`, and `old_sequence`."""
    action = f"CASE WHEN {_OLD} IS NULL THEN 'insert' WHEN {_NEW} IS NULL THEN 'delete' ELSE 'update' END"
    fields = ", ".join(
        _unpack_struct_sql(f"coalesce({_NEW}, {_OLD})", versioning, stored.columns)
    )
    return _drifted_pairs(stored, snapshot, versioning).selectExpr(
        f"{action} AS action",
        f"struct({fields}) AS row",
        f"{_OLD}.{quoted(versioning.sequence)} AS old_sequence",
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the signed rows that turn `before` into `after`."""
    signed = union_all(
        [before.withColumn(SIGN, F.lit(-1)), after.withColumn(SIGN, F.lit(1))]
    )
    net_changes = signed.groupBy(*quote_identifiers(before.columns)).agg(
        F.sum(SIGN).cast("int").alias(SIGN)
    )
    return net_changes.filter(f"{SIGN} != 0")


def merge_slices(
    stored: DataFrame, batch: DataFrame, versioning: Versioning, row_count: int
) -> Slices:
    """Compute slice boundaries for a `HistoryMerge` of the batch with the stored versions or their affected subset."""
    return scd.version_slices(
        _merge_candidates(stored, batch, versioning), versioning, row_count
    )


def first_changes(batch: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the minimum sequence value for each key in the batch."""
    by_key = scd.filter_sequenced(batch, versioning).groupBy(
        *quote_identifiers(versioning.keys)
    )
    return by_key.agg(F.min(column(versioning.sequence)).alias(FIRST_CHANGE))


def late_changes(
    earliest: DataFrame,
    open_versions: DataFrame,
    versioning: Versioning,
    has_deletions: bool,
) -> DataFrame:
    """Return the `first_changes` that may affect a closed version: those before the open one or for a deleted key."""
    open_starts = open_versions.select(*quote_identifiers(versioning.keys), START_AT)
    is_late = F.coalesce(F.col(FIRST_CHANGE) < F.col(START_AT), F.lit(has_deletions))
    return (
        join_on(earliest, open_starts, versioning.keys, "left")
        .filter(is_late)
        .drop(START_AT)
    )


def affected_versions(
    versions: DataFrame, earliest: DataFrame, versioning: Versioning, slices: Slices
) -> DataFrame:
    """Return the stored versions a batch may replace or shorten: those not ending before their key's first change."""
    overlaps = F.expr(f"{END_AT} IS NULL OR {END_AT} >= {FIRST_CHANGE}")
    labelled = slices.label(versions, column(versioning.sequence))
    join_keys = [*versioning.keys, SLICE]
    return drop_slice_columns(
        join_on(
            labelled, slices.replicate(earliest), join_keys, "semi", condition=overlaps
        )
    )


class HistoryMerge:
    """An SCD Type 2 merge that sorts stored versions and an incoming batch into one timeline per key.

    Set `has_deletions` if `close_deleted_keys` may have closed a stored version, so that a late-arriving row cannot
    reopen its key.
    """

    def __init__(
        self,
        stored: DataFrame,
        batch: DataFrame,
        versioning: Versioning,
        slices: Slices,
        has_deletions: bool = False,
    ):
        self._columns = quote_identifiers(stored.columns)
        incoming = (
            scd.deduplicate(batch, versioning)
            if slices.crowded
            else scd.filter_sequenced(batch, versioning)
        )
        df = _merge_candidates(stored, incoming, versioning).withColumnRenamed(
            END_AT, _STORED_END
        )
        # A stored row sorts after its incoming duplicates, so it takes precedence and they have no effect.
        order = [*versioning.oldest_first(stored), F.col(_IS_STORED)]
        df = scd.with_validity_intervals(df, versioning, slices, order)
        df = df.withColumn(_IS_WINNER, F.expr(f"{START_AT} IS DISTINCT FROM {END_AT}"))

        if has_deletions:
            interval = F.expr(
                f"IF({_IS_STORED}, struct({START_AT} AS since, {_STORED_END} AS until), NULL)"
            )
            inherited_end = f"IF({_AROUND}.since = {START_AT} OR {_AROUND}.until > {START_AT}, {_AROUND}.until, NULL)"
            df = slices.last_before(df, _AROUND, interval, order)
            df = df.withColumn(
                END_AT,
                F.expr(
                    f"least({END_AT}, IF({_IS_STORED}, {_STORED_END}, {inherited_end}))"
                ),
            )
        self._timeline = df

    def history(self) -> DataFrame:
        """Return the versions after the merge."""
        return self._timeline.filter(_IS_WINNER).selectExpr(*self._columns)

    def changes(self) -> DataFrame:
        """Return the signed rows that turn the stored versions into `history`."""
        changed = self._timeline.filter(
            f"NOT ({_IS_STORED} AND {_IS_WINNER} AND {END_AT} <=> {_STORED_END})"
        )
        signs = F.expr(
            f"explode(array_compact(array(IF({_IS_STORED}, -1, NULL), IF({_IS_WINNER}, 1, NULL))))"
        )
        signed = changed.withColumn(SIGN, signs).withColumn(
            END_AT, F.expr(f"IF({SIGN} > 0, {END_AT}, {_STORED_END})")
        )
        return signed.selectExpr(*self._columns, SIGN)


def close_deleted_keys(
    versions: DataFrame,
    snapshot: DataFrame,
    versioning: Versioning,
    snapshot_time: Column,
) -> DataFrame:
    """Return the signed rows that close the open version of every key missing from a full source snapshot."""
    snapshot_keys = snapshot.selectExpr(*quote_identifiers(versioning.keys))
    deleted = join_on(
        versions.filter(f"{END_AT} IS NULL"), snapshot_keys, versioning.keys, "anti"
    )
    signed = deleted.withColumn(SIGN, F.expr("explode(array(-1, 1))"))
    return signed.withColumn(
        END_AT, F.when(F.col(SIGN) > 0, F.greatest(START_AT, snapshot_time))
    )


def change_actions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with `action` insert, update or delete. A delete carries the removed row."""
    key_window = Window.partitionBy(*quote_identifiers(keys))
    net_changes = changes.withColumn(_NET, F.sum(SIGN).over(key_window)).filter(
        f"{SIGN} > 0 OR {_NET} < 0"
    )
    action = F.expr(
        f"CASE {_NET} WHEN 1 THEN 'insert' WHEN 0 THEN 'update' ELSE 'delete' END"
    )
    return net_changes.withColumn("action", action).drop(SIGN, _NET)


def upsert_actions(
    merged: DataFrame, changes: DataFrame, batch: DataFrame, versioning: Versioning
) -> DataFrame:
    """Label each row of a merged current state with its `action`: inserted, updated, ignored or untouched."""
    keys = quote_identifiers(versioning.keys)
    action = F.expr(
        f"CASE min({SIGN}) WHEN 1 THEN 'inserted' WHEN -1 THEN 'updated' ELSE 'ignored' END"
    )
    batch_keys = union_all(
        [
            changes.select(*keys, SIGN),
            scd.filter_sequenced(batch, versioning).select(*keys),
        ]
    )
    actions = batch_keys.groupBy(*keys).agg(action.alias("action"))
    return join_on(merged, actions, versioning.keys, "left").fillna(
        {"action": "untouched"}
    )


def history_actions(
    merged: DataFrame, changes: DataFrame, versioning: Versioning
) -> DataFrame:
    """Label each version of a merged history with its `action`: inserted, replaced, shortened or unchanged."""
    row = row_sort_key(merged, versioning.source_columns(merged))
    action = (
        F.when(F.min(SIGN) > 0, "inserted")
        .when(F.min(row) < F.max(row), "replaced")
        .otherwise("shortened")
    )
    actions = changes.groupBy(*quote_identifiers(versioning.version_columns)).agg(
        action.alias("action")
    )
    return join_on(merged, actions, versioning.version_columns, "left").fillna(
        {"action": "unchanged"}
    )


def removed_row_actions(changes: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the keys, `old_sequence`, `action`, `new_sequence` and `new_end` for each row with a negative sign.

    The action is removed, reverted (replaced by another row for the same key or, in a history, version) or extended.
    """
    is_history = END_AT in changes.columns
    sequence = column(versioning.sequence)
    end = (
        F.col(END_AT)
        if is_history
        else F.lit(None).cast(changes.schema[versioning.sequence].dataType)
    )
    row = row_sort_key(changes, versioning.source_columns(changes.drop(SIGN)))
    state = F.struct(sequence.alias("sequence"), end.alias("end"), row.alias("row"))
    pairs = changes.groupBy(
        *quote_identifiers(
            versioning.version_columns if is_history else versioning.keys
        )
    ).agg(
        F.max(F.when(F.col(SIGN) < 0, state)).alias(_OLD),
        F.max(F.when(F.col(SIGN) > 0, state)).alias(_NEW),
    )
    return pairs.filter(f"{_OLD} IS NOT NULL").selectExpr(
        *quote_identifiers(versioning.keys),
        f"{_OLD}.sequence AS old_sequence",
        f"IF({_NEW} IS NULL, 'removed', IF({_OLD}.row = {_NEW}.row, 'extended', 'reverted')) AS action",
        f"{_NEW}.sequence AS new_sequence",
        f"{_NEW}.end AS new_end",
    )


def _merge_candidates(
    stored: DataFrame, incoming: DataFrame, versioning: Versioning
) -> DataFrame:
    """Union the stored and incoming rows, flagging their origin in `_IS_STORED`."""
    incoming = incoming.selectExpr(
        *quote_identifiers(versioning.source_columns(stored)), f"false AS {_IS_STORED}"
    )
    return union_all([stored.selectExpr("*", f"true AS {_IS_STORED}"), incoming])


def _drifted_pairs(
    stored: DataFrame, snapshot: DataFrame, versioning: Versioning
) -> DataFrame:
    pairs = pair_by_key(stored, snapshot, versioning)
    changed = pairs.filter(
        is_distinct_from(to_comparable(pairs, _NEW), to_comparable(pairs, _OLD))
    )
    return changed.filter(
        f"{_NEW} IS NULL OR {_NEW}.{quoted(versioning.sequence)} IS NOT NULL"
    )


def _signed_rows(
    pairs: DataFrame, versioning: Versioning, columns: Sequence[str]
) -> DataFrame:
    """Unpivot each pair into signed rows: -1 for the old row and +1 for the new one."""
    stacked = pairs.selectExpr(
        *quote_identifiers(versioning.keys),
        f"stack(2, {_OLD}, -1, {_NEW}, 1) AS ({_ROW}, {SIGN})",
    )
    return stacked.filter(f"{_ROW} IS NOT NULL").selectExpr(
        *_unpack_struct_sql(_ROW, versioning, columns), SIGN
    )


def _unpack_struct_sql(
    row: str, versioning: Versioning, columns: Sequence[str]
) -> list[str]:
    """Build SQL expressions that select the key columns directly and all other columns from the struct `row`."""
    return [
        (
            quoted(name)
            if name in versioning.keys
            else f"{row}.{quoted(name)} AS {quoted(name)}"
        )
        for name in columns
    ]
