"""Silver tables: the current state (SCD type 1) or full history (SCD type 2) of one source table."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.errors import ConfigurationError
from siltworks.functions.columns import column, quoted, quote_identifiers
from siltworks.functions.cursors import CursorValue, cursor_literal
from siltworks.operators import merge, scd
from siltworks.operators.joins import join_on
from siltworks.operators.merge import FIRST_CHANGE, HistoryMerge
from siltworks.operators.scd import END_AT, START_AT, Versioning
from siltworks.operators.slices import Slices
from siltworks.runtime import (
    compact_partitions,
    materialize,
    collect_aggregates,
    run_concurrently,
)
from siltworks.tables.bronze import added_columns
from siltworks.tables.corrections import Corrections, polled_between
from siltworks.tables.keyed import KeyedTable
from siltworks.tables.stored import StoredTable

# Broadcast up to this many keys with late-arriving rows to find their closed versions. Above that, use a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class SilverSpec:
    """The build settings of a silver table, as defined by its control row."""

    versioning: Versioning
    scd_type: int

    @property
    def keeps_history(self) -> bool:
        return self.scd_type == 2

    def without_repeated_keys(self) -> Self:
        return replace(
            self,
            versioning=replace(
                self.versioning, keys=tuple(dict.fromkeys(self.versioning.keys))
            ),
        )

    def as_json(self) -> dict[str, Any]:
        return {
            "keys": list(self.versioning.keys),
            "sequence": self.versioning.sequence,
            "scd_type": self.scd_type,
        }


@dataclass(frozen=True)
class _Batch:
    """A batch of bronze rows, with row counts to choose the merge strategy and min/max values to prune the scan."""

    rows: DataFrame
    row_count: int
    sequenced_count: int
    first_sequence: Any
    least_key: Any
    greatest_key: Any

    @classmethod
    def of(cls, rows: DataFrame, versioning: Versioning) -> Self:
        sequence = quoted(versioning.sequence)
        key = quoted(versioning.keys[0])
        stats = collect_aggregates(
            rows,
            row_count="count(*)",
            sequenced_count=f"count({sequence})",
            first_sequence=f"min({sequence})",
            least_key=f"min({key})",
            greatest_key=f"max({key})",
        )
        return cls(rows, **stats)


@dataclass(frozen=True)
class SilverTable:
    """The data, quarantine table and streaming checkpoints of one silver table.

    Checkpoints are scoped to a generation. When the spec differs from the one the table was built with, a new
    generation starts: its stream reads bronze from the beginning, and its first batch overwrites data and quarantine.
    """

    spark: SparkSession
    folder: str
    quarantine_folder: str
    spec: SilverSpec
    corrections: Corrections

    @property
    def versioning(self) -> Versioning:
        return self.spec.versioning

    def stored(self) -> KeyedTable:
        return KeyedTable.open(self.spark, self.folder)

    def read(self) -> DataFrame:
        return self.stored().read()

    def current(self, per: tuple[str, ...] | None = None) -> DataFrame:
        """Return the current row for each key, for either SCD type. If given, also deduplicate on the `per` columns."""
        df = self.stored().current().drop(START_AT, END_AT)
        if per is None or per == self.versioning.keys:
            return df
        return scd.current_state(df, Versioning(per, self.versioning.sequence))

    def quarantine(self) -> StoredTable:
        """Open the quarantine table for bronze rows with a null sequence value. The first such row creates it."""
        return StoredTable.open(self.spark, self.quarantine_folder)

    def needs_rebuild(self) -> bool:
        """Return whether the table has rows that were built with a different spec or marked for a rebuild."""
        table = self.stored()
        return table.row_count > 0 and not self._follows_spec(table)

    def progress_folder(self, stream_no: int = 0) -> str:
        """Return the checkpoint folder of a stream into this table. Each current or past bronze location has one."""
        table = self.stored()
        properties = (
            table.properties
            if self._follows_spec(table)
            else self._next_generation(table)
        )
        return f"{self.folder}/progress/{properties['generation']}-{stream_no}"

    def prepare_for(self, changes: DataFrame) -> KeyedTable:
        """Create the table, or add any new columns in `changes` (batch or streaming) without rewriting rows."""
        table = self.stored()
        schema = self._schema_for(changes)
        if not self._follows_spec(table):
            return (
                table
                if table.row_count
                else table.reset(schema, **self._next_generation(table))
            )
        return table.widen(schema) if added_columns(table.schema, schema) else table

    def rebuild(self, changes: DataFrame) -> None:
        """Rebuild the table and its quarantine from all of `changes`."""
        table, batch = self.stored(), self._batch(changes)
        build = partial(self._build, table, batch, **self._next_generation(table))
        run_concurrently(
            self.spark,
            [build, partial(self._set_aside, batch, batch_id=0, stream_no=0)],
        )

    def request_rebuild(self) -> None:
        """Mark the table for a full rebuild from bronze on the next stream run. It stays readable until then."""
        table = self.stored()
        if table.exists:
            table.set_properties(spec=None)

    def finish_rebuild(self, empty_df: DataFrame) -> None:
        """Complete a pending rebuild from the corrections alone, when bronze produced no batch to trigger it."""
        if self.needs_rebuild():
            self.rebuild(empty_df)

    def merge(self, rows: DataFrame, batch_id: int, stream_no: int = 0) -> int:
        """Merge one micro-batch idempotently and return its row count.

        A batch that is small relative to the table is written as a patch; a large one is merged into a new base.
        """
        table = self.prepare_for(rows)
        batch = self._batch(rows)
        write_quarantine = partial(self._set_aside, batch, batch_id, stream_no)
        run_concurrently(
            self.spark, [partial(self._fold, table, batch), write_quarantine]
        )
        return batch.row_count

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert a batch of any size as a patch, and return the changes as signed rows."""
        self._require_spec()
        return self._patch(self.prepare_for(rows), self._batch(rows)).last_patch()

    def changes_by(self, rows: DataFrame) -> DataFrame:
        """Return the signed rows that `upsert` would write."""
        return self._changes(self.stored(), self._batch(rows))

    def resync(self, snapshot: DataFrame) -> DataFrame:
        """Sync an SCD type 1 table to a full source snapshot, and return the changes as signed rows."""
        self._require_spec(scd_type=1)
        table = self.stored()
        return table.patch(
            merge.snapshot_changes(table.read(), snapshot, self.versioning)
        ).last_patch()

    def close_deleted(self, snapshot: DataFrame, taken_at: Column) -> DataFrame:
        """Close the open versions of keys missing from a full snapshot, and return the changes as signed rows."""
        self._require_spec(scd_type=2)
        table = self.stored()
        changes = merge.close_deleted_keys(
            table.read(), snapshot, self.versioning, taken_at
        )
        return table.patch(changes, has_deletions=True).last_patch()

    def withdraw(
        self, bronze_df: DataFrame, since: datetime, until: datetime
    ) -> DataFrame:
        """Roll back the effect of the polls in a time range, and return the changes as signed rows."""
        self.corrections.withdraw(since, until)
        if (quarantine := self.quarantine()).exists:
            quarantine.replace(self.corrections.without_withdrawn(quarantine.read()))
        return self.restate(bronze_df, bronze_df.filter(polled_between(since, until)))

    def restate(self, bronze_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Recompute the keys in `affected_df` from all bronze rows, and return the changes as signed rows.

        New corrections are applied this way, so the result matches a full rebuild.
        """
        self._require_spec()
        table, keys = self.stored(), self.versioning.keys
        keys_df, _ = materialize(
            affected_df.select(*quote_identifiers(keys)).distinct()
        )
        corrected = self.corrections.with_repaired_rows(
            self.corrections.screen(join_on(bronze_df, keys_df, keys, "semi"))
        )
        changes, stats = materialize(join_on(corrected, keys_df, keys, "semi"))
        before = join_on(table.read(), keys_df, keys, "semi")
        after = self._rows_from(changes, stats["rows"])
        has_deletions = (
            table.properties["has_deletions"] or self.corrections.has_repairs
        )
        return table.patch(
            merge.diff_rows(before, after), has_deletions=has_deletions
        ).last_patch()

    def _batch(self, rows: DataFrame) -> _Batch:
        return _Batch.of(self.corrections.screen(rows), self.versioning)

    def _fold(self, table: KeyedTable, batch: _Batch) -> None:
        if not self._follows_spec(table):
            self._build(table, batch, **self._next_generation(table))
        elif not table.row_count:
            self._build(table, batch)
        elif table.is_large_change(batch.sequenced_count):
            table.replace(self._merged(table, batch), table.row_count + batch.row_count)
        elif batch.sequenced_count:
            self._patch(table, batch)

    def _build(self, table: KeyedTable, batch: _Batch, **properties: Any) -> None:
        df = self._rows_from(
            self.corrections.with_repaired_rows(batch.rows), batch.sequenced_count
        )
        table.replace(df, batch.row_count, **properties)

    def _rows_from(self, changes: DataFrame, row_count: int) -> DataFrame:
        if not self.spec.keeps_history:
            return scd.current_state(changes, self.versioning)
        slices = scd.version_slices(changes, self.versioning, row_count)
        return self.corrections.close_deleted(
            scd.history(changes, self.versioning, slices=slices)
        )

    def _merged(self, table: KeyedTable, batch: _Batch) -> DataFrame:
        target = table.read()
        if not self.spec.keeps_history:
            return merge.merge_state(target, batch.rows, self.versioning)
        slices = merge.merge_slices(
            target, batch.rows, self.versioning, table.row_count + batch.row_count
        )
        return HistoryMerge(
            target,
            batch.rows,
            self.versioning,
            slices,
            table.properties["has_deletions"],
        ).history()

    def _patch(self, table: KeyedTable, batch: _Batch) -> KeyedTable:
        """Merge the batch with only the stored rows it can affect, and write only the rows that change."""
        table = table.compact_if_due()
        return table.patch(self._changes(table, batch))

    def _changes(self, table: KeyedTable, batch: _Batch) -> DataFrame:
        current = table.rows_matching(batch.rows)
        if isinstance(batch.least_key, CursorValue):
            key = column(self.versioning.keys[0])
            in_range = key.between(
                cursor_literal(batch.least_key), cursor_literal(batch.greatest_key)
            )
            current = current.filter(key.isNull() | in_range)
        if not self.spec.keeps_history:
            return merge.state_changes(current, batch.rows, self.versioning)
        closed, slices = self._closed_within_reach(table, batch, current)
        target = current.unionByName(closed)
        return HistoryMerge(
            target,
            batch.rows,
            self.versioning,
            slices,
            table.properties["has_deletions"],
        ).changes()

    def _closed_within_reach(
        self, table: KeyedTable, batch: _Batch, current: DataFrame
    ) -> tuple[DataFrame, Slices]:
        """Return the closed versions that the batch can affect, and the slices to use for the merge.

        For a large table it is cheaper to find the keys with late-arriving rows first: only those keys can affect
        closed versions, and there are usually few of them.
        """
        first_changes = merge.first_changes(batch.rows, self.versioning)
        earliest = batch.first_sequence
        can_broadcast = False
        if table.buckets:
            late = merge.late_changes(
                first_changes,
                current,
                self.versioning,
                table.properties["has_deletions"],
            )
            first_changes, stats = materialize(late)
            earliest = collect_aggregates(
                first_changes, earliest=f"min({FIRST_CHANGE})"
            )["earliest"]
            can_broadcast = stats["rows"] <= MAX_BROADCAST_KEYS
        closed = table.closed()
        if isinstance(earliest, CursorValue | None):
            closed = closed.filter(F.col(END_AT) >= cursor_literal(earliest))
        slices = merge.merge_slices(
            closed, batch.rows, self.versioning, table.row_count + batch.row_count
        )
        if can_broadcast:
            unsliced = Slices(self.versioning.keys)
            return (
                merge.affected_versions(
                    closed, F.broadcast(first_changes), self.versioning, unsliced
                ),
                slices,
            )
        return (
            merge.affected_versions(closed, first_changes, self.versioning, slices),
            slices,
        )

    def _set_aside(self, batch: _Batch, batch_id: int, stream_no: int) -> None:
        quarantine = self.quarantine()
        invalid_df = compact_partitions(scd.unsequenced(batch.rows, self.versioning))
        last_batches = quarantine.properties.get("last_batches", {})
        current_batch = {str(stream_no): batch_id}
        if batch_id == stream_no == 0 and quarantine.exists:
            quarantine.replace(invalid_df, last_batches=current_batch)
        elif (
            batch.sequenced_count < batch.row_count
            and last_batches.get(str(stream_no), -1) < batch_id
        ):
            quarantine.append(invalid_df, last_batches=last_batches | current_batch)

    def _schema_for(self, changes: DataFrame) -> StructType:
        schema = StructType(
            [changes.schema[name] for name in self.versioning.source_columns(changes)]
        )
        if self.spec.keeps_history:
            sequence_type = schema[self.versioning.sequence].dataType
            schema.add(START_AT, sequence_type).add(END_AT, sequence_type)
        return schema

    def _follows_spec(self, table: KeyedTable) -> bool:
        return table.properties.get("spec") == self.spec.as_json()

    def _next_generation(self, table: KeyedTable) -> dict[str, Any]:
        return {
            "spec": self.spec.as_json(),
            "identity": list(self.versioning.keys),
            "versioned_by": (
                self.versioning.sequence if self.spec.keeps_history else None
            ),
            "generation": table.properties.get("generation", 0) + 1,
            "has_deletions": self.corrections.has_repairs,
        }

    def _require_spec(self, scd_type: int | None = None) -> None:
        if scd_type not in (None, self.spec.scd_type):
            raise ConfigurationError(
                f"This change needs a type {scd_type} table, but {self.folder} is not one."
            )
        if self.needs_rebuild():
            raise ConfigurationError(
                f"{self.folder} was built with other settings and has to be rebuilt first."
            )
