"""Deduplicating appends whose cost scales with batch size rather than table size.

Duplicate rows share a driving column value, so the table is range-partitioned on it and each batch is compared only
with the affected partitions. A very late row reads one old partition instead of all data written since.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from siltworks.functions.columns import column, internal_name
from siltworks.operators.joins import join_on
from siltworks.tables.stored import StoredTable

DAYS_PER_RANGE = 14
# For non-temporal columns, the range width is chosen so that the first batch spans about this many ranges.
RANGES_IN_FIRST_BATCH = 16
# Range IDs wrap around, which caps the partition folders written per append regardless of the values.
RANGE_COUNT = 256

_RANGE = internal_name("range")
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def append_new_rows(
    table: StoredTable, batch: DataFrame, driving_column: str, batch_id: int
) -> StoredTable:
    """Deduplicate a batch and append the rows that are not already in the table."""
    numeric_value = _numeric_driving_value(batch, driving_column)
    width = table.properties.get("range_width") or _range_width(batch, driving_column)
    range_id = F.coalesce(
        F.pmod(F.floor(numeric_value / (width or 1)), F.lit(RANGE_COUNT)).cast(
            "string"
        ),
        F.lit("none"),
    )
    new_rows = (
        _find_new_rows(table, batch, range_id)
        .withColumn(_RANGE, range_id)
        .hint("rebalance", _RANGE)
        .drop(_RANGE)
    )
    return table.append(new_rows, range_id, batch_id=batch_id, range_width=width)


def _find_new_rows(table: StoredTable, batch: DataFrame, range_id: Column) -> DataFrame:
    """Return distinct batch rows not in the table. The semi-join avoids shuffling the table for a small batch."""
    deduplicated = batch.distinct()
    if not table.row_count:
        return deduplicated
    affected_partitions = {
        partition for (partition,) in batch.select(range_id).distinct().collect()
    }
    existing_rows = join_on(
        table.read_partitions(affected_partitions),
        deduplicated,
        deduplicated.columns,
        "semi",
    )
    return join_on(deduplicated, existing_rows, deduplicated.columns, "anti")


def _numeric_driving_value(df: DataFrame, driving_column: str) -> Column:
    """Convert the driving column to a session-independent number (days since the epoch for temporal types)."""
    value = column(driving_column)
    match df.schema[driving_column].dataType:
        case TimestampType():
            return F.unix_seconds(value) / 86_400
        case DateType() | TimestampNTZType():
            return F.unix_date(value.cast("date"))
        case NumericType():
            return value.cast("double")
    return F.conv(
        F.hex(F.substring(value.cast("string").cast("binary"), 1, 8)), 16, 10
    ).cast("double")


def _range_width(batch: DataFrame, driving_column: str) -> float | None:
    """Return the partition range width, or None if a non-temporal driving column has no non-null values."""
    if isinstance(batch.schema[driving_column].dataType, _TIME_TYPES):
        return DAYS_PER_RANGE
    percentiles = batch.agg(
        F.percentile_approx(_numeric_driving_value(batch, driving_column), [0.01, 0.99])
    ).first()[0]
    return percentiles and max(
        (percentiles[1] - percentiles[0]) / RANGES_IN_FIRST_BATCH, 1.0
    )
