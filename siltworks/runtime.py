"""Spark session utilities: shared scratch storage, lineage truncation and concurrent job execution."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.errors import ConfigurationError

# Defaults for the `spark.siltworks.*` session settings; see the README for details.
TUNING_DEFAULTS = {
    "parallelJobs": 8,
    "maxBatchBytes": 0,
    "minSliceRows": 25_000,
    "rowsPerBucket": 4_000_000,
}


def tuning(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(f"spark.siltworks.{name}", str(TUNING_DEFAULTS[name])))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir`, the folder that every executor can reach."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = _local_temp_folder()
    return f"{shared_dir.rstrip('/')}/siltworks/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="siltworks-")


def materialize(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows to shared scratch storage and read them back, so executor loss does not trigger recomputation.

    Also returns the row count (under the key `rows`) and the given metrics, all observed during the write.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, F.count("*").alias("rows"), *aggregates).write.parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path), observation.get


def collect_aggregates(rows: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Compute global aggregates and collect them through Arrow to avoid local time zone conversion."""
    return (
        rows.selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
        .toArrow()
        .to_pylist()[0]
    )


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(tuning(spark, "parallelJobs")) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter on a large scan, to avoid writing one small file per task."""
    return rows.hint("rebalance")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, such as settings or a run report, using Arrow to avoid Python workers."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
