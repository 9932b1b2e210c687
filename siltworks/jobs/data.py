"""Data folder access and default dates for the jobs."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.files import Folder
from siltworks.operators import scd
from siltworks.runtime import run_concurrently
from siltworks.sales.tables import SPECS
from siltworks.sources.folder import FolderSource
from siltworks.tables.lake import Lake
from siltworks.tables.silver import SilverTable

# The date range of the bronze archives, the load boundaries within it, and the source export timestamp.
FIRST_DAY = date(2024, 1, 1)
MID_YEAR = date(2024, 7, 1)
LAST_MONTH = date(2024, 12, 1)
LAST_DAY = date(2024, 12, 31)
EXPORTED_AT = datetime(2025, 1, 6, 6)


class DataFolder:
    """The Parquet tables that a job reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.path}/{name}.parquet")
        return self._tables[name]

    def source(self, destination: str) -> DataFrame:
        return self.table(f"source_{destination}")

    def bronze(self, destination: str) -> DataFrame:
        """Read ingested rows from the bronze table if this folder is a lake root, otherwise from the archive."""
        bronze_table = Lake.under(self.spark, self.path).landing(destination)
        return (
            bronze_table.read()
            if bronze_table.exists
            else self.table(f"bronze_{destination}")
        )

    def current(self, destination: str, *columns: str) -> DataFrame:
        """Return the latest bronze record per key, limited to the keys and `columns` if any are given."""
        return scd.current_state(
            self.bronze(destination), SPECS[destination].versioning, columns or None
        )

    def as_source(self) -> FolderSource:
        return FolderSource(self.spark, self.path)

    def archived(self) -> list[str]:
        """List the destinations that have a bronze archive."""
        names = (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("bronze_")
        )
        return [
            name.removeprefix("bronze_").removesuffix(".parquet")
            for name in names
            if name.endswith(".parquet")
        ]

    def adopt_archives(
        self, lake: Lake, destinations: Iterable[str] | None = None
    ) -> None:
        """Initialize the lake's missing bronze tables by registering the archives in place, without copying data."""

        def register_archive(name: str) -> None:
            if not lake.bronze(name).exists:
                lake.bronze(name).adopt(f"{self.path}/bronze_{name}.parquet")

        run_concurrently(
            self.spark,
            (
                partial(register_archive, name)
                for name in destinations or self.archived()
            ),
        )

    def build_silver(
        self, lake: Lake, destinations: Sequence[str]
    ) -> dict[str, SilverTable]:
        """Rebuild the lake's silver tables from the full bronze archives."""
        silver_tables = {name: lake.silver(name, SPECS[name]) for name in destinations}
        run_concurrently(
            self.spark,
            (
                partial(silver.rebuild, self.bronze(name))
                for name, silver in silver_tables.items()
            ),
        )
        return silver_tables


def hex_encode_columns(df: DataFrame, *binary_columns: str) -> DataFrame:
    """Encode binary columns, such as row versions, as hex strings."""
    return df.withColumns({name: F.hex(name) for name in binary_columns})
