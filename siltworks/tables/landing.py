"""The current and previous bronze table locations of a destination."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltworks.files import safe_child_path
from siltworks.functions.columns import quoted
from siltworks.runtime import union_all
from siltworks.tables.bronze import BronzeTable
from siltworks.tables.state import load_state, save_state


class TableLocation(NamedTuple):
    catalog: str
    schema: str


@dataclass(frozen=True)
class BronzeDestination:
    """A destination's bronze tables, one for each catalog and schema it has been configured with.

    The first location names the destination's initial table. Moving to a new location starts an empty table, and the
    next poll performs a full load. Earlier tables are left unchanged and still feed silver.
    """

    spark: SparkSession
    destination: str
    folder: str
    in_catalog: bool = False

    def tables(self) -> list[BronzeTable]:
        """Return the bronze tables in the order their locations were first configured."""
        return self._tables(self._places()[1])

    def present(self) -> BronzeTable:
        _, locations, current_index = self._places()
        return self._tables(locations)[current_index]

    @property
    def exists(self) -> bool:
        return any(table.exists for table in self.tables())

    @property
    def schema(self) -> StructType:
        """The schema of the table with the most columns."""
        return max(
            [table.schema for table in self.tables() if table.exists]
            or [self.present().schema],
            key=len,
        )

    def read(self) -> DataFrame:
        """Return the union of the bronze rows from all locations."""
        schema = self.schema
        return union_all(
            table.read().to(schema) for table in self.tables() if table.exists
        )

    def move_to(self, candidates: Collection[TableLocation]) -> None:
        """Switch to the first candidate by name, unless the current location is a candidate. Case-insensitive."""
        version, locations, current_index = self._places()
        candidates = {
            TableLocation(catalog.lower(), schema.lower())
            for catalog, schema in candidates
        }
        if candidates and not candidates.intersection(
            locations[current_index : current_index + 1]
        ):
            locations = list(dict.fromkeys([*locations, min(candidates)]))
            state = {"places": locations, "present": locations.index(min(candidates))}
            save_state(self.spark, f"{self.folder}/places", version + 1, state)

    def _places(self) -> tuple[int, list[TableLocation], int]:
        version, state = load_state(self.spark, f"{self.folder}/places")
        return (
            version,
            [TableLocation(*location) for location in state.get("places", [])],
            state.get("present", 0),
        )

    def _tables(self, locations: list[TableLocation]) -> list[BronzeTable]:
        tables = []
        for catalog, schema in locations:
            folder = (
                safe_child_path(
                    safe_child_path(f"{self.folder}/moved", catalog), schema
                )
                if tables
                else self.folder
            )
            name = (
                (f"{quoted(catalog)}.{quoted(schema)}", quoted(self.destination))
                if self.in_catalog
                else None
            )
            tables.append(BronzeTable(self.spark, self.destination, folder, name))
        return tables or [BronzeTable(self.spark, self.destination, self.folder)]
