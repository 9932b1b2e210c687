"""Streaming merge from bronze into silver."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from siltworks.runtime import empty_table
from siltworks.streaming.raw import register_raw_view, run_available_now
from siltworks.tables.bronze import BronzeTable
from siltworks.tables.landing import BronzeDestination
from siltworks.tables.silver import SilverTable


def refresh_silver(
    bronze: BronzeTable | BronzeDestination,
    silver: SilverTable,
    after_batch: Callable[[DataFrame], object] | None = None,
) -> int:
    """Merge new rows from a bronze table, or all of a destination's tables, into silver and return the count read.

    `after_batch` runs after a batch is committed but before it is checkpointed, so it must also be idempotent.
    """
    empty_df = empty_table(bronze.spark, bronze.schema)
    row_counts = []
    silver.prepare_for(empty_df)

    def run_stream(stream_index: int, table: BronzeTable) -> None:
        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            row_counts.append(
                silver.merge(batch.to(empty_df.schema), batch_id, stream_index)
            )
            if after_batch:
                after_batch(batch)

        run_available_now(
            register_raw_view(table), silver.progress_folder(stream_index), handle_batch
        )

    for stream_index, table in enumerate(
        bronze.tables() if isinstance(bronze, BronzeDestination) else [bronze]
    ):
        if table.exists:
            run_stream(stream_index, table)
    silver.finish_rebuild(empty_df)
    return sum(row_counts)
