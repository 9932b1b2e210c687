"""Spark bucketing for Parquet folders, so that a large table can be joined without being shuffled.

Spark uses buckets only for a plain equi-join on exactly the bucket columns, which rules out null-safe joins and
joins on a key prefix. Rows are therefore bucketed and joined on a single stored hash column, which is never null.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.functions.columns import (
    column,
    struct_of,
    sql_string_literal,
    internal_name,
)

HASH = internal_name("hash")
_LOOKUP_HASH = internal_name("wanted_hash")
_LOOKUP = internal_name("wanted")


def hash_columns(names: Sequence[str]) -> Column:
    return F.xxhash64(*map(column, names))


@dataclass(frozen=True)
class Buckets:
    spark: SparkSession
    count: int

    def spread(self, df: DataFrame, row_hash: Column) -> DataFrame:
        """Add `HASH` and repartition to one partition per bucket, so that `save` writes one file per bucket."""
        return df.withColumn(HASH, row_hash).repartition(self.count, HASH)

    def save(self, writer: DataFrameWriter, path: str, order: Sequence[str]) -> None:
        """Write bucketed files sorted by `order`, so Parquet statistics allow data skipping on its first column."""
        with self._catalog_name() as table_name:
            writer.bucketBy(self.count, HASH).sortBy(*order).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, path: str, schema: StructType) -> DataFrame:
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}, {HASH} BIGINT) USING parquet "
                f"CLUSTERED BY ({HASH}) INTO {self.count} BUCKETS LOCATION {sql_string_literal(path)}"
            )
            return self.spark.table(table_name)

    def filter(
        self, df: DataFrame, lookup: DataFrame, bucket_keys: Sequence[str], how: str
    ) -> DataFrame:
        """Apply a null-safe semi or anti join on all columns of `lookup`, without shuffling or sorting `df`."""
        typed = lookup.select(
            *(
                column(name).cast(df.schema[name].dataType).alias(name)
                for name in lookup.columns
            )
        )
        values = struct_of(lookup.columns)
        hashed_lookup = typed.select(
            hash_columns(bucket_keys).alias(_LOOKUP_HASH), values.alias(_LOOKUP)
        )
        # Compare the values with a range predicate so that Spark does not treat them as an extra join key.
        condition = (F.col(HASH) == F.col(_LOOKUP_HASH)) & values.between(
            F.col(_LOOKUP), F.col(_LOOKUP)
        )
        return df.join(
            hashed_lookup.repartition(self.count, _LOOKUP_HASH).hint("shuffle_hash"),
            condition,
            how,
        )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a name for a temporary external table, since Spark supports bucketing only through its catalog.

        The table is dropped on exit, but its files are kept.
        """
        table_name = f"siltworks_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
