"""Storage locations for the tables of a deployment."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from siltworks.control.table import read_catalog_control_table
from siltworks.errors import ConfigurationError
from siltworks.files import Folder, safe_child_path
from siltworks.functions.columns import quoted
from siltworks.runtime import scratch_folder
from siltworks.tables.bronze import BronzeTable
from siltworks.tables.corrections import Corrections
from siltworks.tables.keyed import KeyedTable, open_table
from siltworks.tables.landing import BronzeDestination
from siltworks.tables.silver import SilverSpec, SilverTable
from siltworks.tables.stored import StoredTable

LOCATIONS = ("control", "specs", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """The locations of the control table, the deployed specs and the bronze, silver and gold layers.

    If `catalog_schema` is set, runs also publish their silver and gold tables there as views for SQL users. If
    `bronze_in_catalog` is set, each bronze table is a catalog table named by its control row. `control_table` names
    a catalog table that operators edit with SQL, which is used instead of the one in `control_folder`.
    """

    spark: SparkSession
    control_folder: str
    specs_folder: str
    bronze_folder: str
    silver_folder: str
    gold_folder: str
    catalog_schema: str | None = None
    bronze_in_catalog: bool = False
    control_table: str | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, **overrides: str | bool | None
    ) -> Self:
        """Create a lake with the default layout under `root`. Keyword arguments override individual fields."""
        folders = {f"{name}_folder": f"{root}/{name}" for name in LOCATIONS}
        return cls(spark, **(folders | overrides))

    @classmethod
    def scratch(cls, spark: SparkSession, **overrides: str | bool | None) -> Self:
        """Create an empty lake in the session's shared scratch space."""
        return cls.under(spark, scratch_folder(spark, "lake"), **overrides)

    def control(self) -> StoredTable:
        """Open the control table in `control_folder` for editing."""
        if self.control_table:
            raise ConfigurationError(
                f"The control table {self.control_table} is edited with SQL."
            )
        return StoredTable.open(self.spark, self.control_folder)

    def read_control(self) -> DataFrame:
        """Return a snapshot of the control table. Later edits do not affect the result."""
        return (
            read_catalog_control_table(self.spark, self.control_table)
            if self.control_table
            else self.control().read()
        )

    def specs(self) -> StoredTable:
        return StoredTable.open(self.spark, self.specs_folder)

    def landing(self, destination: str) -> BronzeDestination:
        folder = safe_child_path(self.bronze_folder, f"bronze_{destination}")
        return BronzeDestination(
            self.spark, destination, folder, self.bronze_in_catalog
        )

    def bronze(self, destination: str) -> BronzeTable:
        """Return the bronze table that the destination's polls currently write to."""
        return self.landing(destination).present()

    def source_quarantine(self, destination: str) -> BronzeTable:
        """Return the quarantine table for source rows that were not ingested because their driving column is null."""
        folder = safe_child_path(self.bronze_folder, f"quarantine_source_{destination}")
        return BronzeTable(self.spark, destination, folder)

    def silver(self, destination: str, spec: SilverSpec) -> SilverTable:
        table_path, quarantine_path, repairs_path, withdrawals_path = (
            safe_child_path(self.silver_folder, f"{prefix}_{destination}")
            for prefix in ("silver", "quarantine_bronze", "repairs", "withdrawn_polls")
        )
        corrections = Corrections(
            self.spark,
            repairs_path,
            withdrawals_path,
            spec.versioning,
            spec.keeps_history,
        )
        return SilverTable(self.spark, table_path, quarantine_path, spec, corrections)

    def derived(self, name: str) -> StoredTable:
        """Open a table derived from bronze and stored in the silver layer, such as a change feed."""
        return StoredTable.open(self.spark, safe_child_path(self.silver_folder, name))

    def gold(self, name: str) -> StoredTable:
        return StoredTable.open(self.spark, safe_child_path(self.gold_folder, name))

    def maintained(self, name: str) -> KeyedTable:
        """Open a gold table that streams update incrementally."""
        return KeyedTable.open(self.spark, safe_child_path(self.gold_folder, name))

    def publish(self, name: str, table: StoredTable) -> None:
        """Publish this version of the table as a catalog view, if `catalog_schema` is set."""
        if self.catalog_schema:
            table.publish(f"{self.catalog_schema}.{quoted(name)}")

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view of the same name, such as `silver_orders`."""
        for name in Folder(self.spark, self.bronze_folder).names():
            if (
                destination := BronzeDestination(
                    self.spark, name, f"{self.bronze_folder}/{name}"
                )
            ).exists:
                destination.read().createOrReplaceTempView(quoted(name))
        for name, table in self._stored_tables().items():
            if table.exists:
                table.read_public().createOrReplaceTempView(quoted(name))

    def unused_folders(self) -> list[str]:
        """List the data folders that no table references any more. The library itself never deletes them."""
        return [
            folder
            for table in self._stored_tables().values()
            for folder in table.unused_folders()
        ]

    def _stored_tables(self) -> dict[str, StoredTable]:
        folders = {"control": self.control_folder, "specs": self.specs_folder}
        for layer in (self.silver_folder, self.gold_folder):
            folders |= {
                name: f"{layer}/{name}" for name in Folder(self.spark, layer).names()
            }
        return {
            name: open_table(self.spark, folder) for name, folder in folders.items()
        }
