"""Bronze layer: stores every polled row, with one immutable Parquet folder per load."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.errors import ConfigurationError, MissingTableError, SchemaChangeError
from siltworks.files import Folder, escape_glob
from siltworks.functions.columns import sql_string_literal
from siltworks.functions.cursors import CursorValue, cursor_from_text, serialize_cursor
from siltworks.functions.dates import utc_now
from siltworks.operators.extract import compute_cursor
from siltworks.runtime import empty_table
from siltworks.tables.state import State, load_state, save_state

logger = logging.getLogger(__name__)

_ADOPTED = "adopted"
_OWNER = "siltworks.folder"


@dataclass(frozen=True)
class LoadResult:
    """The result of a single append."""

    rows: DataFrame
    row_count: int
    added_columns: tuple[str, ...]


def added_columns(existing: StructType, incoming: StructType) -> tuple[str, ...]:
    """Return the columns added by `incoming`. Reject dropped columns and type changes, which would corrupt silver."""
    old_types, new_types = (
        {field.name: field.dataType for field in schema.toNullable()}
        for schema in (existing, incoming)
    )
    errors = [f"{name} was dropped" for name in old_types if name not in new_types]
    errors += [
        f"{name} was {data_type.simpleString()}, now {new_types[name].simpleString()}"
        for name, data_type in old_types.items()
        if new_types.get(name, data_type) != data_type
    ]
    if errors:
        raise SchemaChangeError(f"The source's columns changed: {'; '.join(errors)}.")
    return tuple(name for name in new_types if name not in old_types)


class BronzeTable:
    """An append-only table that can be read as a batch or as a stream.

    Its state holds the evolved schema, each load's maximum driving column value, and the cursor. A load advances the
    cursor only after `record_cursor` confirms that its poll finished. If `catalog_name` (quoted schema and table
    names) is set, the table is also registered as an external table in the Spark catalog and streamed by that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        catalog_name: tuple[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.catalog_name = catalog_name

    @property
    def exists(self) -> bool:
        return "schema" in self._state()

    @property
    def schema(self) -> StructType:
        return self._schema(self._state())

    def adopt(self, path: str) -> None:
        """Initialize the table from an existing Parquet table, which is read in place and never modified."""
        if self.exists:
            raise ConfigurationError(
                f"Bronze table {self.name} already has rows and cannot adopt {path}."
            )
        self._update(
            adopted=Folder(self.spark, path).path,
            schema=self.spark.read.parquet(path).schema.jsonValue(),
        )

    def append(self, df: DataFrame) -> LoadResult:
        """Append `df` as a new load unless it is empty. It may add columns, but not drop them or change their types."""
        state = self._state()
        schema = df.schema.toNullable()
        new_columns = (
            added_columns(self._schema(state), schema) if "schema" in state else ()
        )
        if new_columns:
            logger.warning(
                "Bronze table %s gains the columns %s.",
                self.name,
                ", ".join(new_columns),
            )
        if new_columns or "schema" not in state:
            self._update(schema=schema.jsonValue())
        path = f"{self.folder}/loads/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        if not (row_count := observation.get["rows"]):
            Folder(self.spark, path).discard()
        if self.catalog_name:
            self._register()
        written_rows = (
            self.spark.read.schema(schema).parquet(path)
            if row_count
            else empty_table(self.spark, schema)
        )
        return LoadResult(written_rows, row_count, new_columns)

    def read(self, lower_bound: CursorValue | None = None) -> DataFrame:
        """Read the ingested rows, skipping loads known to be entirely below `lower_bound` if it is set."""
        state = self._state()
        paths = self._loads(state)
        if lower_bound is not None:
            for name, serialized_max in state.get("greatest", {}).items():
                if (
                    serialized_max is None
                    or cursor_from_text(serialized_max) < lower_bound
                ):
                    paths.pop(name, None)
        if not paths:
            return empty_table(self.spark, self._schema(state))
        return self.spark.read.schema(self._schema(state)).parquet(*paths.values())

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream all existing and future rows, in batches of about `max_batch_bytes` if it is set."""
        state = self._state()
        reader = self.spark.readStream
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if self.catalog_name:
            return reader.table(self._register())
        reader = reader.schema(self._schema(state))
        df = reader.parquet(f"{escape_glob(self.folder)}/loads/*")
        if _ADOPTED in state:
            # A glob pattern lets the path refer to either a single file or a folder.
            parent, slash, name = state[_ADOPTED].rpartition("/")
            df = df.union(
                reader.parquet(f"{escape_glob(parent)}{slash}{{{escape_glob(name)}}}")
            )
        return df

    def cursor(self, driving_column: str) -> CursorValue | None:
        """Return the high-water mark of completed polls, or None if they have ingested nothing."""
        state = self._state()
        if state.get("driving_column") != driving_column:
            state = self.record_cursor(driving_column)
        return cursor_from_text(state["cursor"])

    def record_cursor(self, driving_column: str) -> State:
        """Confirm all loads and advance the cursor, scanning only loads with no recorded maximum."""
        state = self._state()
        is_same_column = state.get("driving_column") == driving_column
        max_by_load, cursor = (
            (state["greatest"], state["cursor"]) if is_same_column else ({}, None)
        )
        new_max_by_load = {}
        for name, path in self._loads(state).items():
            if name not in max_by_load:
                load = self.spark.read.schema(self._schema(state)).parquet(path)
                has_column = driving_column in load.columns
                new_max_by_load[name] = serialize_cursor(
                    compute_cursor(load, driving_column) if has_column else None
                )
        if is_same_column and not new_max_by_load:
            return state
        cursor = max(
            filter(None, [cursor, *new_max_by_load.values()]),
            key=cursor_from_text,
            default=None,
        )
        return self._update(
            driving_column=driving_column,
            greatest=max_by_load | new_max_by_load,
            cursor=cursor,
        )

    def rewind(self, driving_column: str, value: CursorValue) -> None:
        """Rewind the cursor to `value` if it is currently higher. Only subsequent loads advance it again."""
        cursor = self.cursor(driving_column)
        if cursor is not None and value < cursor:
            self.record_cursor(driving_column)
            self._update(cursor=serialize_cursor(value))

    def _register(self) -> str:
        """Create or update the catalog table and return its qualified name."""
        state = self._state()
        name = ".".join(self.catalog_name)
        folder = Folder(self.spark, f"{self.folder}/loads")
        if _ADOPTED in state:
            raise ConfigurationError(
                f"{name} cannot be one catalog table, because it reads an archive in place."
            )
        if not self.spark.catalog.tableExists(name):
            folder.create()
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.catalog_name[0]}")
            self.spark.sql(
                f"CREATE TABLE {name} ({self._schema(state).toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"LOCATION {sql_string_literal(folder.path)} TBLPROPERTIES ('{_OWNER}' = {sql_string_literal(folder.path)})"
            )
        elif (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_OWNER)
            != folder.path
        ):
            raise ConfigurationError(
                f"The catalog already has a table {name} that does not belong to this lake."
            )
        catalog_columns = self.spark.table(name).columns
        if new_fields := [
            field for field in self._schema(state) if field.name not in catalog_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        self.spark.catalog.refreshTable(name)
        return name

    def _loads(self, state: State) -> dict[str, str]:
        folder = Folder(self.spark, f"{self.folder}/loads")
        paths = {name: f"{folder.path}/{name}" for name in folder.names()}
        return {_ADOPTED: state[_ADOPTED], **paths} if _ADOPTED in state else paths

    def _schema(self, state: State) -> StructType:
        if "schema" not in state:
            raise MissingTableError(f"Nothing has landed in bronze table {self.name}.")
        return StructType.fromJson(state["schema"])

    def _state(self) -> State:
        return load_state(self.spark, self.folder)[1]

    def _update(self, **changes: object) -> State:
        version, state = load_state(self.spark, self.folder)
        save_state(self.spark, self.folder, version + 1, state | changes)
        return state | changes
