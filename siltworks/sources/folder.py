"""File-based source with one Parquet export per table, named `source_<destination>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from siltworks.control.manifest import ManifestEntry
from siltworks.files import Folder
from siltworks.functions.columns import column
from siltworks.functions.cursors import CursorValue
from siltworks.operators.extract import filter_from_bound
from siltworks.runtime import compact_partitions


class ExportedTable:
    """A source table backed by a DataFrame and filtered in Spark."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self.columns = rows.columns

    def scan(self) -> DataFrame:
        return self._rows

    def rows_since(
        self, driving_column: str, lower_bound: CursorValue | None
    ) -> DataFrame:
        return filter_from_bound(self._rows, driving_column, lower_bound)

    def rows_without(self, driving_column: str) -> DataFrame:
        return compact_partitions(self._rows.filter(column(driving_column).isNull()))


class FolderSource:
    """A source that resolves tables by destination name, ignoring the manifest entry's database and schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._names = set(self._folder.names())

    def address(self, entry: ManifestEntry) -> str:
        return f"source_{entry.destination_table}.parquet"

    def table(self, address: str) -> ExportedTable | None:
        if address not in self._names:
            return None
        return ExportedTable(self._spark.read.parquet(f"{self._folder.path}/{address}"))

    def is_transient(self, error: Exception) -> bool:
        return False
