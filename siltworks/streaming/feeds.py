"""Streams from bronze into tables other than silver.

Writes are idempotent: each commit records its batch ID, and batches that are already committed are skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.functions.columns import column, quoted, quote_identifiers
from siltworks.functions.cursors import cursor_literal
from siltworks.functions.dates import start_of_hour
from siltworks.operators.joins import lookup_join
from siltworks.operators.scd import (
    POLLED_AT,
    Versioning,
    versions_not_ended_before,
    filter_sequenced,
)
from siltworks.operators.temporal_joins import join_as_of
from siltworks.runtime import empty_table, collect_aggregates, union_all
from siltworks.streaming.distinct import append_new_rows
from siltworks.streaming.raw import register_raw_view, run_available_now
from siltworks.tables.bronze import BronzeTable
from siltworks.tables.silver import SilverTable
from siltworks.tables.stored import StoredTable

# Below this fraction of the dimension's row count, a batch justifies an extra pass to filter the dimension by its keys.
SMALL_BATCH_SHARE = 0.25

_CHANGE_RATE_SCHEMA = """
    hour_start timestamp_ntz, landed_rows bigint, changes bigint,
    first_polled_at timestamp_ntz, last_polled_at timestamp_ntz
"""


def forward_distinct(
    bronze: BronzeTable, driving_column: str, output: StoredTable
) -> None:
    """Append each distinct source row to `output` once, regardless of how far apart its duplicates arrive."""

    def append_batch(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        append_new_rows(table, batch, driving_column, batch_id)

    stream = register_raw_view(bronze).drop(POLLED_AT)
    output = output.latest().create_if_absent(stream.schema)
    _stream_to_table(
        stream,
        output if output.schema == stream.schema else output.widen(stream.schema),
        append_batch,
    )


def enrich_as_of(
    bronze: BronzeTable,
    kept: Sequence[str],
    at: str,
    dimension: SilverTable,
    stamps: Sequence[str],
    output: StoredTable,
) -> None:
    """Append the `kept` columns of each bronze row to `output`, enriched from an SCD type 2 dimension.

    `stamps` lists the dimension columns to look up by key, as of the event time in column `at`.
    """
    keys = dimension.versioning.keys

    def enrich_batch(batch: DataFrame) -> DataFrame:
        history = dimension.stored()
        batch_stats = collect_aggregates(
            batch, row_count="count(*)", earliest=f"min({quoted(at)})"
        )
        versions = versions_not_ended_before(
            history.read(), cursor_literal(batch_stats["earliest"])
        )
        if batch_stats["row_count"] < SMALL_BATCH_SHARE * history.row_count:
            batch_keys = batch.selectExpr(*quote_identifiers(keys)).distinct()
            versions = lookup_join(
                versions, batch_keys, keys, "semi", row_count=history.row_count
            )
        row_count = batch_stats["row_count"] + history.row_count
        return join_as_of(
            batch,
            versions,
            dimension.versioning,
            column(at),
            stamps,
            row_count=row_count,
        )

    stream = register_raw_view(bronze).selectExpr(*quote_identifiers(kept))
    _stream_to_table(
        stream,
        output,
        lambda table, batch, batch_id: table.append(
            enrich_batch(batch), batch_id=batch_id
        ),
    )
    if not output.latest().exists:
        output.reset(enrich_batch(empty_table(bronze.spark, stream.schema)).schema)


def count_ingested_rows(bronze: BronzeTable, output: StoredTable) -> None:
    """Append each batch's row count per poll to `output`."""

    def append_counts(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        table.append(
            batch.groupBy(POLLED_AT).agg(F.count("*").alias("landed_rows")),
            batch_id=batch_id,
        )

    stream = register_raw_view(bronze).select(POLLED_AT)
    _stream_to_table(
        stream,
        output.latest().create_if_absent(
            StructType([*stream.schema]).add("landed_rows", "long")
        ),
        append_counts,
    )


def monitor_change_rate(
    bronze: BronzeTable, versioning: Versioning, figures: StoredTable
) -> None:
    """Maintain row counts, distinct change counts and first and last poll times in `figures`, by hour of change.

    Changes are deduplicated against a narrow table of previously seen versions, stored in the `figures` folder.
    """
    stream = filter_sequenced(register_raw_view(bronze), versioning).selectExpr(
        *quote_identifiers(versioning.version_columns), POLLED_AT
    )
    seen_versions = StoredTable.open(
        bronze.spark, f"{figures.folder}/seen"
    ).create_if_absent(stream.drop(POLLED_AT).schema)
    hour = start_of_hour(column(versioning.sequence)).alias("hour_start")

    def record_new_versions(batch: DataFrame, batch_id: int) -> DataFrame:
        table = seen_versions.latest()
        if not table.has_batch(batch_id):
            table = append_new_rows(
                table, batch.drop(POLLED_AT), versioning.sequence, batch_id
            )
        return table.last_appended()

    def update_metrics(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        poll_time_columns = (
            F.col(POLLED_AT).alias(name)
            for name in ("first_polled_at", "last_polled_at")
        )
        ingested_rows = batch.select(
            hour, F.lit(1).alias("landed_rows"), *poll_time_columns
        )
        changes = record_new_versions(batch, batch_id).select(
            hour, F.lit(1).alias("changes")
        )
        by_hour = union_all([table.read(), ingested_rows, changes]).groupBy(
            "hour_start"
        )
        totals = by_hour.agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.sum("changes").alias("changes"),
            F.min("first_polled_at").alias("first_polled_at"),
            F.max("last_polled_at").alias("last_polled_at"),
        )
        table.replace(totals, batch_id=batch_id)

    _stream_to_table(
        stream,
        figures.latest().create_if_absent(StructType.fromDDL(_CHANGE_RATE_SCHEMA)),
        update_metrics,
    )


def _stream_to_table(
    stream: DataFrame,
    output: StoredTable,
    write_batch: Callable[[StoredTable, DataFrame, int], object],
) -> None:
    """Call `write_batch` for each batch not yet committed to the table.

    The checkpoint is stored in the table's folder, since the committed batch IDs are only valid for that checkpoint.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        table = output.latest()
        if not table.has_batch(batch_id):
            write_batch(table, batch, batch_id)

    run_available_now(stream, f"{output.folder}/progress", handle_batch)
