"""A merge-on-read table with one current row per key, which applies small changes without a full rewrite.

The table consists of a base followed by patches of signed rows. A read returns the base rows whose keys appear in no
patch, plus the latest patch row for each key, unless it is a delete. An SCD type 2 table has two partitions: open and
closed versions. A large base is bucketed: current rows by key, and closed versions by key and sequence value, which
avoids skew from keys with long histories.
"""

from collections.abc import Sequence
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.functions.columns import (
    quoted,
    quote_identifiers,
    struct_of,
    internal_name,
)
from siltworks.operators.joins import join_on, lookup_join
from siltworks.operators.merge import SIGN
from siltworks.operators.scd import END_AT
from siltworks.runtime import tuning
from siltworks.tables.buckets import HASH, Buckets, hash_columns
from siltworks.tables.stored import StoredTable

# Patches are compacted into the base once they reach this count, or exceed this fraction of its row count.
MAX_PATCHES = 32
MAX_PATCHED_SHARE = 0.5
# A table too small for MIN_BUCKETS is cheap to shuffle, and is stored without buckets.
MIN_BUCKETS = 8
MAX_BUCKETS = 65_536
# Bucket by only the first column of a composite key (e.g. the order ID of order lines) if no value has more rows.
MAX_ROWS_PER_LEADING_KEY = 1000

_OPEN, _CLOSED = "open", "closed"
_VERSION = internal_name("version")
_ROW = internal_name("row")


class KeyedTable(StoredTable):
    """A table whose first write sets the properties `identity` (key columns) and `versioned_by` (type 2 sequence)."""

    @property
    def identity(self) -> list[str]:
        return self.properties["identity"]

    @property
    def buckets(self) -> int:
        return self.parts[0]["buckets"] if self.parts else 0

    @property
    def row_count(self) -> int:
        return sum(part.get("growth", part["rows"]) for part in self.parts)

    def is_large_change(self, change_count: int) -> bool:
        """Return whether this many changed rows are better written as a new base than as patches."""
        return change_count > MAX_PATCHED_SHARE * sum(
            base["rows"] for base in self.parts[:1]
        )

    def read(self) -> DataFrame:
        return (
            self.current().unionByName(self.closed())
            if self.properties.get("versioned_by")
            else self.current()
        )

    def current(self) -> DataFrame:
        return self._rows(_OPEN)

    def closed(self) -> DataFrame:
        """Return the closed versions of an SCD type 2 table."""
        return self._rows(_CLOSED)

    def unmerged(self) -> StoredTable:
        """Return the raw base and patches, including superseded rows. Cheap to read and sufficient for sampling."""
        return StoredTable(self.spark, self.folder, self.version, self.state)

    def rows_matching(self, lookup: DataFrame) -> DataFrame:
        """Return a superset of the current rows that match `lookup` on the key columns it contains."""
        join_keys = [name for name in self.identity if name in lookup.columns]
        if set(self._hashed(_OPEN)) <= set(join_keys):
            return self._rows(
                _OPEN, lookup.select(*quote_identifiers(self._hashed(_OPEN))).distinct()
            )
        keys_df = lookup.select(*quote_identifiers(join_keys)).distinct()
        return lookup_join(
            self.current(),
            keys_df,
            join_keys,
            "semi",
            self.unmerged().read(),
            self.unmerged().row_count,
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the signed rows written after `version`, or None if the table has been replaced since."""
        if self.parts and self.parts[0]["version"] > version:
            return None
        return self._read(
            [part for part in self.parts if part["version"] > version],
            self._patch_schema,
        ).drop(_VERSION)

    def last_patch(self) -> DataFrame:
        """Return the signed rows that `patch` wrote to create this version."""
        return self.changes_since(self.version - 1)

    def replace(
        self, rows: DataFrame, expected_rows: int = 0, **properties: Any
    ) -> Self:
        """Write a new base. `expected_rows` is a row count estimate that determines the number of buckets."""
        layout = self.properties | properties
        buckets = Buckets(
            self.spark,
            min(expected_rows // tuning(self.spark, "rowsPerBucket"), MAX_BUCKETS),
        )
        if buckets.count < MIN_BUCKETS:
            return self._commit(
                rows.schema,
                [self._write(rows, _partition_column(layout)) | {"buckets": 0}],
                properties,
            )
        bucket_keys = _bucket_keys(rows, layout["identity"])
        row_hash = hash_columns(bucket_keys)
        order = layout["identity"]
        if layout.get("versioned_by"):
            row_hash = F.when(F.isnull(END_AT), row_hash).otherwise(
                hash_columns(_identity_columns(layout, _CLOSED))
            )
            order = [END_AT, *order]
        base = self._write(
            buckets.spread(rows, row_hash),
            _partition_column(layout),
            partial(buckets.save, order=order),
        )
        return self._commit(
            rows.schema,
            [base | {"buckets": buckets.count, "hashed": bucket_keys}],
            properties,
        )

    def patch(self, changes: DataFrame, **properties: Any) -> Self:
        """Apply signed rows as a patch.

        A row with a positive sign is upserted by key. The row it replaces only has to be included, with a negative
        sign, for an SCD type 2 table or when `row_count` and `changes_since` must be exact.
        """
        if not self.parts:
            return self.replace(self.read()).patch(changes, **properties)
        versioned = changes.withColumn(_VERSION, F.lit(self.version + 1))
        patch = self._write(
            versioned,
            _partition_column(self.properties),
            growth=F.coalesce(F.sum(SIGN), F.lit(0)),
        )
        return self._commit(
            self.schema, self.parts + ([patch] if patch["rows"] else []), properties
        )

    def compact_if_due(self) -> Self:
        """Compact the patches into a new base if they have become expensive to read."""
        patch_sizes = [patch["rows"] for patch in self.parts[1:]]
        if patch_sizes and (
            len(patch_sizes) >= MAX_PATCHES or self.is_large_change(sum(patch_sizes))
        ):
            return self.replace(self.read(), self.row_count)
        return self

    @property
    def _patch_schema(self) -> StructType:
        return self.schema.add(SIGN, "integer").add(_VERSION, "integer")

    def _hashed(self, partition: str) -> list[str]:
        return (
            self.parts[0]["hashed"]
            if self.buckets and partition == _OPEN
            else _identity_columns(self.properties, partition)
        )

    def _rows(self, partition: str, lookup: DataFrame | None = None) -> DataFrame:
        filters = [] if lookup is None else [(lookup, "semi")]
        patch_count = len(self._paths(self.parts[1:], [partition]))
        if not patch_count:
            return self._base(partition, filters)
        log, keys = self._read(
            self.parts[1:], self._patch_schema, [partition]
        ), _identity_columns(self.properties, partition)
        if lookup is not None:
            log = join_on(log, lookup, lookup.columns, "semi")
        unchanged = self._base(
            partition, [*filters, (log.select(*quote_identifiers(keys)), "anti")]
        )
        if patch_count > 1:
            value_columns = [name for name in log.columns if name not in keys]
            latest_row = F.max_by(
                struct_of(value_columns), struct_of([_VERSION, SIGN])
            ).alias(_ROW)
            log = (
                log.groupBy(*quote_identifiers(keys))
                .agg(latest_row)
                .select(*quote_identifiers(keys), f"{_ROW}.*")
            )
        return unchanged.unionByName(
            log.filter(f"{SIGN} > 0").select(*quote_identifiers(unchanged.columns))
        )

    def _base(
        self, partition: str, filters: Sequence[tuple[DataFrame, str]]
    ) -> DataFrame:
        """Read one partition of the base and apply the semi and anti joins in `filters`."""
        buckets = Buckets(self.spark, self.buckets)
        paths = self._paths(self.parts[:1], [partition])
        if buckets.count and paths:
            df = buckets.read(*paths, self.schema)
            for lookup, how in filters:
                df = buckets.filter(df, lookup, self._hashed(partition), how)
            return df.drop(HASH)
        df = self._read(self.parts[:1], self.schema, [partition])
        for lookup, how in filters:
            df = join_on(df, lookup, lookup.columns, how)
        return df

    def _sql(self) -> str:
        base = self._read_sql(self.parts[:1], self.schema)
        patches = self.parts[1:]
        if not patches:
            return base
        keys = quote_identifiers(_identity_columns(self.properties, _CLOSED))
        columns = ", ".join(quote_identifiers(self.schema.names))
        return f"""
            WITH base AS ({base}), log AS ({self._read_sql(patches, self._patch_schema)})
            SELECT * FROM base ANTI JOIN log ON {" AND ".join(f"base.{name} <=> log.{name}" for name in keys)}
            UNION ALL
            SELECT {_ROW}.* FROM (
                SELECT max_by(IF({SIGN} > 0, struct({columns}), NULL), struct({_VERSION}, {SIGN})) AS {_ROW}
                FROM log GROUP BY {", ".join(keys)})
            WHERE {_ROW} IS NOT NULL
        """


def open_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open a table as a `KeyedTable` if it has key columns, otherwise as a `StoredTable`."""
    table = StoredTable.open(spark, folder)
    return (
        KeyedTable(spark, folder, table.version, table.state)
        if "identity" in table.properties
        else table
    )


def _identity_columns(layout: dict[str, Any], partition: str) -> list[str]:
    sequence = layout.get("versioned_by") if partition == _CLOSED else None
    return (
        list(dict.fromkeys([*layout["identity"], sequence]))
        if sequence
        else layout["identity"]
    )


def _partition_column(layout: dict[str, Any]) -> Column | None:
    return (
        F.when(F.isnull(END_AT), _OPEN).otherwise(_CLOSED)
        if layout.get("versioned_by")
        else None
    )


def _bucket_keys(rows: DataFrame, keys: list[str]) -> list[str]:
    if len(keys) == 1:
        return keys
    key_counts = rows.groupBy(quoted(keys[0])).agg(F.count("*").alias(_ROW))
    return (
        keys[:1]
        if key_counts.filter(F.col(_ROW) > MAX_ROWS_PER_LEADING_KEY).isEmpty()
        else keys
    )
