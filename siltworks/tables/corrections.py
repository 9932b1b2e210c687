"""Operator corrections to bronze data: withdrawn polls, and repairs derived from source snapshots.

Bronze is immutable, so corrections are stored in two regular tables alongside silver. They are applied to every row
loaded into silver, so they persist across later runs and rebuilds, for either SCD type.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.columns import column, quoted, internal_name
from siltworks.functions.cursors import cursor_literal
from siltworks.functions.dates import clock_time
from siltworks.operators.joins import join_on
from siltworks.operators.scd import END_AT, POLLED_AT, START_AT, Versioning
from siltworks.runtime import create_small_dataframe, union_all
from siltworks.tables.stored import StoredTable

_REPAIR = internal_name("repair")
_IS_DELETE = "action = 'delete'"


def polled_between(since: datetime, until: datetime) -> Column:
    """Return a predicate for rows polled from `since` (inclusive) to `until` (exclusive)."""
    return (F.col(POLLED_AT) >= clock_time(since)) & (
        F.col(POLLED_AT) < clock_time(until)
    )


@dataclass(frozen=True)
class Corrections:
    """The corrections for one silver table.

    A repair holds its `repair_no`, an `action`, the source `row` (or the deleted row), the `old_sequence` of the
    incorrect silver row, the latest poll time it covers (`landed_until`) and, for a delete, `closed_at`. Repairs are
    invalidated when the keys or the driving column change, since they were detected by comparing on those columns.
    """

    spark: SparkSession
    repairs_folder: str
    withdrawals_folder: str
    versioning: Versioning
    keeps_history: bool

    @property
    def has_repairs(self) -> bool:
        return self._repairs() is not None

    def withdraw(self, since: datetime, until: datetime) -> None:
        if (since, until) not in self._withdrawals():
            df = create_small_dataframe(
                self.spark, [(since, until)], "since timestamp_ntz, until timestamp_ntz"
            )
            StoredTable.open(self.spark, self.withdrawals_folder).append(df)

    def record_repairs(
        self, actions: DataFrame, landed_until: datetime | None, deleted_at: Column
    ) -> None:
        """Store the `snapshot_actions` of one snapshot as repairs."""
        table = StoredTable.open(self.spark, self.repairs_folder)
        sequence_type = actions.schema["old_sequence"].dataType
        metadata_columns = {
            "repair_no": F.lit(table.version + 1),
            "landed_until": cursor_literal(landed_until).cast("timestamp_ntz"),
            "closed_at": F.when(
                F.expr(_IS_DELETE),
                F.greatest("old_sequence", deleted_at.cast(sequence_type)),
            ),
        }
        write = table.append if self.has_repairs else table.replace
        write(
            actions.withColumns(metadata_columns),
            version_columns=self.versioning.version_columns,
        )

    def without_withdrawn(self, changes: DataFrame) -> DataFrame:
        for since, until in self._withdrawals():
            changes = changes.filter(~polled_between(since, until))
        return changes

    def screen(self, changes: DataFrame) -> DataFrame:
        """Filter out bronze rows that are withdrawn or superseded by a repair.

        A repaired row supersedes previously ingested rows that would otherwise take precedence, and any duplicate of
        the row it replaced. Rows of a deleted key are kept for SCD type 2 and dropped for type 1.
        """
        changes = self.without_withdrawn(changes)
        repairs = self._repairs()
        if repairs is None:
            return changes
        sequence = column(self.versioning.sequence)
        repair = F.col(_REPAIR)
        already_seen = (F.col(POLLED_AT) <= repair["landed_until"]) | (
            sequence == repair["old_sequence"]
        )
        has_precedence = sequence.between(
            self._sequence(repair["row"]), F.coalesce(repair["old_sequence"], sequence)
        )
        was_deleted = F.lit(not self.keeps_history) & (
            sequence <= repair["old_sequence"]
        )
        is_superseded = F.when(repair["action"] == "delete", was_deleted).otherwise(
            already_seen & has_precedence
        )
        return join_on(
            changes,
            self._by_key(repairs),
            self.versioning.keys,
            "anti",
            condition=is_superseded,
        )

    def with_repaired_rows(self, changes: DataFrame) -> DataFrame:
        """Union `changes` with the source rows upserted by active repairs."""
        active_repairs = self._standing_repairs()
        if active_repairs is None:
            return changes
        return union_all(
            [changes, active_repairs.filter(f"NOT {_IS_DELETE}").select("row.*")]
        )

    def close_deleted(self, versions: DataFrame) -> DataFrame:
        """Close each SCD type 2 version that was in effect when its key was detected as deleted."""
        active_repairs = self._standing_repairs()
        if active_repairs is None:
            return versions
        start = F.col(START_AT)
        end = F.col(END_AT)
        repair = F.col(_REPAIR)
        has_started = (start < repair["closed_at"]) | (start == repair["old_sequence"])
        is_effective = has_started & (end.isNull() | (end > repair["closed_at"]))
        deletes = self._by_key(active_repairs.filter(_IS_DELETE))
        joined = join_on(
            versions, deletes, self.versioning.keys, "left", condition=is_effective
        )
        return joined.withColumn(END_AT, F.coalesce(repair["closed_at"], end)).drop(
            _REPAIR
        )

    def _withdrawals(self) -> list[tuple[datetime, datetime]]:
        table = StoredTable.open(self.spark, self.withdrawals_folder)
        return (
            [tuple(row.values()) for row in table.read().toArrow().to_pylist()]
            if table.exists
            else []
        )

    def _repairs(self) -> DataFrame | None:
        table = StoredTable.open(self.spark, self.repairs_folder)
        return (
            table.read()
            if table.properties.get("version_columns")
            == self.versioning.version_columns
            else None
        )

    def _standing_repairs(self) -> DataFrame | None:
        """Return the repairs not superseded by a later repair. Each key has at most one per snapshot."""
        repairs = self._repairs()
        if repairs is None:
            return None
        key_window = Window.partitionBy(
            *(f"row.{quoted(key)}" for key in self.versioning.keys)
        )
        later_repairs_window = key_window.orderBy(F.desc("repair_no")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        if self.keeps_history:
            sequence = self._sequence(F.col("row"))
            reopened_at = F.min(F.when(~F.expr(_IS_DELETE), sequence)).over(
                later_repairs_window
            )
            is_active = F.coalesce(
                F.coalesce("closed_at", sequence) < reopened_at, F.lit(True)
            )
        else:
            is_active = F.count("*").over(later_repairs_window) == 0
        return repairs.withColumn("stands", is_active).filter("stands")

    def _by_key(self, repairs: DataFrame) -> DataFrame:
        keys = (F.col("row")[key].alias(key) for key in self.versioning.keys)
        return repairs.select(F.struct("*").alias(_REPAIR), *keys)

    def _sequence(self, row: Column) -> Column:
        return row[self.versioning.sequence]
