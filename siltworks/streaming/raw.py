"""Raw layer: expose bronze tables as untransformed streaming views and process them with `availableNow` triggers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from siltworks.functions.columns import quoted
from siltworks.runtime import tuning
from siltworks.tables.bronze import BronzeTable


def register_raw_view(bronze: BronzeTable) -> DataFrame:
    """Register the bronze stream as the temporary view `raw_<table>` and return it."""
    stream = bronze.stream(tuning(bronze.spark, "maxBatchBytes"))
    stream.createOrReplaceTempView(quoted(f"raw_{bronze.name}"))
    return stream


def run_available_now(
    stream: DataFrame,
    checkpoint_location: str,
    handle_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass the rows that arrived since the last checkpoint to `handle_batch`, then stop.

    Progress is checkpointed after each batch. A failed batch is replayed with the same ID and rows.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_location
    ).trigger(availableNow=True)
    query = writer.foreachBatch(handle_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
