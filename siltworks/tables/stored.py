"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a directory it is reading from, and a failed overwrite loses the table. Each write therefore
goes to a new directory, then commits table state listing the active directories along with properties such as the
last streaming batch applied. A failure at any point leaves the previous version current.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.errors import MissingTableError
from siltworks.files import Folder
from siltworks.functions.columns import (
    column,
    public_names,
    quoted,
    quote_identifiers,
    sql_string_literal,
    internal_name,
)
from siltworks.runtime import empty_table
from siltworks.tables.state import State, load_state, save_state

Part = dict[str, Any]

_PARTITION = internal_name("partition")


@dataclass(frozen=True)
class StoredTable:
    """A table snapshot. Writes return the next version and fail if another writer has already committed it."""

    spark: SparkSession
    folder: str
    version: int
    state: State

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest version of the table, which need not exist yet."""
        return cls(spark, Folder(spark, folder).path, *load_state(spark, folder))

    def latest(self) -> Self:
        return self.open(self.spark, self.folder)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise MissingTableError(f"No table is stored at {self.folder}.")
        return StructType.fromJson(self.state["schema"])

    @property
    def properties(self) -> dict[str, Any]:
        return self.state.get("properties", {})

    @property
    def comment(self) -> str | None:
        return self.properties.get("comment")

    @property
    def parts(self) -> list[Part]:
        return self.state.get("parts", [])

    @property
    def row_count(self) -> int:
        return sum(part["rows"] for part in self.parts)

    @property
    def last_write(self) -> str | None:
        """The directory of the latest data part. It differs between two versions whenever their rows differ."""
        return self.parts[-1]["folder"] if self.parts else None

    def read(self) -> DataFrame:
        return self._read(self.parts, self.schema)

    def read_public(self) -> DataFrame:
        """Read the table without the library's internal columns."""
        return self.read().select(*quote_identifiers(public_names(self.schema.names)))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read rows appended under the given partition values (as strings), pruning all other partitions."""
        return self._read(self.parts, self.schema, partitions)

    def reset(self, schema: StructType, **properties: Any) -> Self:
        """Commit an empty table with the given schema."""
        return self._commit(schema, [], properties)

    def create_if_absent(self, schema: StructType, **properties: Any) -> Self:
        return self if self.exists else self.reset(schema, **properties)

    def replace(self, rows: DataFrame, **properties: Any) -> Self:
        """Overwrite the table with `rows`. Unspecified properties keep their values."""
        return self._commit(rows.schema, [self._write(rows)], properties)

    def append(
        self, rows: DataFrame, partition: Column | None = None, **properties: Any
    ) -> Self:
        """Append `rows`, optionally partitioned by `partition`. Rows and `properties` are committed atomically."""
        return self._commit(
            rows.schema, [*self.parts, self._write(rows, partition)], properties
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a write with this `batch_id` property, or a later one, has been committed."""
        return self.properties.get("batch_id", -1) >= batch_id

    def last_appended(self) -> DataFrame:
        return self._read(self.parts[-1:], self.schema)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_col: str,
        values: Sequence[str],
        **properties: Any,
    ) -> Self:
        """Overwrite partitions where `partition_col`, cast to string, is in `values`. Each gets its own directory."""
        value_expr = column(partition_col).cast("string")
        slots = {f"slot{i}": value for i, value in enumerate(values)}
        slot_expr = F.coalesce(
            *(F.when(value_expr == value, slot) for slot, value in slots.items())
        )
        written = self._write(
            rows,
            slot_expr,
            **{slot: F.count_if(value_expr == value) for slot, value in slots.items()},
        )
        retained_parts = [
            part for part in self.parts if part["partition"] not in values
        ]
        new_parts = [
            {
                "folder": f"{written['folder']}/{_PARTITION}={slot}",
                "rows": written[slot],
                "partition": value,
            }
            for slot, value in slots.items()
            if written[slot]
        ]
        return self._commit(rows.schema, retained_parts + new_parts, properties)

    def widen(self, schema: StructType) -> Self:
        """Evolve to a schema with additional columns, which read as null for existing rows."""
        return self._commit(schema, self.parts, {})

    def set_properties(self, **properties: Any) -> Self:
        return self._commit(self.schema, self.parts, properties)

    def publish(self, view_name: str) -> None:
        """Publish this version as a catalog view with the table's comment. Querying it requires only Spark."""
        query = f"SELECT {', '.join(quote_identifiers(public_names(self.schema.names)))} FROM ({self._sql()})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} COMMENT {sql_string_literal(self.comment or '')} AS {query}"
        )

    def unused_folders(self) -> list[str]:
        """List data directories this version does not reference. They are safe to delete while no job is running."""
        data_dir = Folder(self.spark, f"{self.folder}/data")
        referenced_dirs = {part["folder"].split("/")[0] for part in self.parts}
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced_dirs
        ]

    def _paths(
        self, parts: Sequence[Part], partitions: Collection[str] | None = None
    ) -> list[str]:
        paths = []
        for part in parts:
            folder = f"{self.folder}/data/{part['folder']}"
            selected = [
                value
                for value in part.get("partitions", ())
                if partitions is None or value in partitions
            ]
            paths += (
                [f"{folder}/{_PARTITION}={value}" for value in selected]
                if "partitions" in part
                else [folder]
            )
        return paths

    def _read(
        self,
        parts: Sequence[Part],
        schema: StructType,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        paths = self._paths(parts, partitions)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _sql(self) -> str:
        return self._read_sql(self.parts, self.schema)

    def _read_sql(self, parts: Sequence[Part], schema: StructType) -> str:
        """Build the SQL for `_read`. SQL file scans cannot take a schema, so missing columns become typed nulls."""
        null_struct = f"CAST(NULL AS STRUCT<{schema.toDDL()}>)"

        def build_projection(present: Collection[str]) -> str:
            exprs = {
                name: (
                    quoted(name) if name in present else f"{null_struct}.{quoted(name)}"
                )
                for name in schema.names
            }
            return ", ".join(
                f"{expr} AS {quoted(name)}" for name, expr in exprs.items()
            )

        queries = [
            f"SELECT {build_projection(self.spark.read.parquet(path).columns)} FROM parquet.{quoted(path)}"
            for path in self._paths(parts)
        ]
        return (
            " UNION ALL ".join(queries) or f"SELECT {build_projection(())} WHERE false"
        )

    def _write(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
        **metrics: Column,
    ) -> Part:
        part = {
            "folder": f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}",
            "version": self.version + 1,
        }
        [path], observation = self._paths([part]), Observation()
        metrics = {"rows": F.count("*"), **metrics}
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        if partition is None:
            save(observed_df.write, path)
        else:
            save(
                observed_df.withColumn(_PARTITION, partition).write.partitionBy(
                    _PARTITION
                ),
                path,
            )
            part["partitions"] = [
                name.removeprefix(f"{_PARTITION}=")
                for name in Folder(self.spark, path).names()
            ]
        return part | observation.get

    def _commit(
        self, schema: StructType, parts: list[Part], properties: dict[str, Any]
    ) -> Self:
        state = {
            "schema": schema.toNullable().jsonValue(),
            "parts": parts,
            "properties": self.properties | properties,
        }
        save_state(self.spark, self.folder, self.version + 1, state)
        return replace(self, version=self.version + 1, state=state)
