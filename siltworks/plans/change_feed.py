"""An append-only change feed recording each poll's inserts and updates to a table's current state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import struct_of, internal_name
from siltworks.functions.cursors import (
    cursor_from_text,
    cursor_literal,
    serialize_cursor,
)
from siltworks.operators import merge, scd
from siltworks.operators.extract import compute_cursor
from siltworks.operators.polls import change_feed
from siltworks.operators.scd import POLLED_AT, Versioning
from siltworks.runtime import union_all
from siltworks.tables.keyed import KeyedTable
from siltworks.tables.stored import StoredTable

_WHOLE_ROW = internal_name("whole_row")


def extend_change_feed(
    feed: StoredTable,
    bronze: DataFrame,
    versioning: Versioning,
    select_exprs: Sequence[str],
) -> StoredTable:
    """Append the changes from unprocessed polls, applying the SQL `select_exprs` to the `change_feed` output.

    Only unprocessed polls are read from bronze. They are compared with the current rows of their keys, which are
    stored in a state table under the feed's directory and updated from the feed's most recent append.
    """
    cursor = cursor_from_text(feed.properties.get("covered"))
    new_polls = (
        bronze
        if cursor is None
        else bronze.filter(F.col(POLLED_AT) > cursor_literal(cursor))
    )
    next_cursor = compute_cursor(new_polls, POLLED_AT)
    if feed.exists and next_cursor is None:
        return feed
    if feed.row_count:
        previous_state = (
            _current_rows(feed, versioning)
            .rows_matching(new_polls)
            .withColumn(POLLED_AT, cursor_literal(cursor))
        )
        changes = change_feed(
            union_all([new_polls, previous_state]), versioning
        ).filter(F.col(POLLED_AT) > cursor_literal(cursor))
    else:
        changes = change_feed(new_polls, versioning)
    row_struct = struct_of(versioning.source_columns(bronze)).alias(_WHOLE_ROW)
    return feed.append(
        changes.select(*map(F.expr, select_exprs), row_struct),
        covered=serialize_cursor(next_cursor),
    )


def _current_rows(feed: StoredTable, versioning: Versioning) -> KeyedTable:
    state = KeyedTable.open(feed.spark, f"{feed.folder}/current")
    if state.properties.get("shows") == feed.version:
        return state
    appended = feed.last_appended().select(f"{_WHOLE_ROW}.*")
    if not state.exists:
        initial_state = scd.current_state(appended, versioning)
        return state.replace(
            initial_state,
            feed.row_count,
            identity=list(versioning.keys),
            shows=feed.version,
        )
    state = (
        state if state.schema == appended.schema else state.widen(appended.schema)
    ).compact_if_due()
    return state.patch(
        merge.state_changes(state.rows_matching(appended), appended, versioning),
        shows=feed.version,
    )
