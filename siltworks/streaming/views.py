"""Incrementally maintained materialized views over silver tables."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from siltworks.errors import ConfigurationError
from siltworks.runtime import empty_table, run_concurrently
from siltworks.streaming.silver import refresh_silver
from siltworks.tables.keyed import KeyedTable
from siltworks.tables.lake import Lake
from siltworks.tables.silver import SilverSpec

Tables = Mapping[str, KeyedTable]
Changes = Mapping[str, DataFrame]


class IncrementalView(ABC):
    """A materialized view over silver tables, updated from their signed change rows instead of being recomputed.

    The view commits its rows together with the silver versions they reflect. A refresh applies only the changes since
    those versions, so failures and replayed batches cannot double-count a change.
    """

    name: str
    identity: list[str]
    inputs: Mapping[str, SilverSpec]
    # The input used to estimate the view's row count, or None if the view stays small.
    sized_like: str | None = None

    def __init__(self, lake: Lake):
        self._lake = lake
        self._silvers = {
            destination: lake.silver(destination, spec)
            for destination, spec in self.inputs.items()
        }
        self._lock = threading.Lock()

    @abstractmethod
    def compute(self, tables: Tables) -> DataFrame:
        """Compute the full view from its input tables."""

    @abstractmethod
    def advance(self, view: KeyedTable, tables: Tables, changes: Changes) -> DataFrame:
        """Return one signed upsert or delete row per key affected by `changes`, which `tables` already include."""

    def stored(self) -> KeyedTable:
        """Return the backing table used by `advance`, including any running totals."""
        return self._lake.maintained(self.name)

    def read(self) -> DataFrame:
        """Read the view's published rows."""
        return self.stored().read_public()

    def publish(self, view: KeyedTable) -> None:
        """Publish the refreshed view to readers."""
        self._lake.publish(self.name, view)

    def run(self) -> None:
        """Stream all inputs into silver concurrently, refreshing the view after every batch."""
        bronze_inputs = {
            destination: self._lake.landing(destination) for destination in self.inputs
        }
        for destination, silver in self._silvers.items():
            if silver.needs_rebuild():
                raise ConfigurationError(
                    f"{self.name} needs silver_{destination} built as {silver.spec.as_json()}."
                )
            silver.prepare_for(
                empty_table(self._lake.spark, bronze_inputs[destination].schema)
            )
        refresh_tasks = (
            partial(
                refresh_silver,
                bronze_inputs[destination],
                silver,
                after_batch=lambda _: self.refresh(),
            )
            for destination, silver in self._silvers.items()
        )
        run_concurrently(self._lake.spark, refresh_tasks)
        self.refresh()
        for destination, silver in self._silvers.items():
            self._lake.publish(f"silver_{destination}", silver.stored())

    def refresh(self) -> None:
        """Update the view to the latest silver versions, regardless of which job wrote them."""
        with self._lock:
            self.publish(self._caught_up(self.stored()))

    def _caught_up(self, view: KeyedTable) -> KeyedTable:
        tables = {
            destination: silver.stored()
            for destination, silver in self._silvers.items()
        }
        applied_versions = view.properties.get("shows", {})
        latest_versions = {name: table.version for name, table in tables.items()}
        if applied_versions == latest_versions:
            return view
        changes = {
            name: table.changes_since(applied_versions.get(name, 0))
            for name, table in tables.items()
        }
        # A full recompute costs no more than the silver rewrite that triggered it.
        if None in changes.values() or not view.exists:
            expected_rows = tables[self.sized_like].row_count if self.sized_like else 0
            return view.replace(
                self.compute(tables),
                expected_rows,
                identity=self.identity,
                shows=latest_versions,
            )
        view = view.compact_if_due()
        return view.patch(self.advance(view, tables, changes), shows=latest_versions)
