"""Helpers for building small tables and comparing results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

Job = Callable[[SparkSession, str], DataFrame]

# Simulate large tables: split hot keys at a low row count, bucket silver tables, and allow only explicit broadcasts.
LARGE_TABLE_SETTINGS = {
    "spark.siltworks.minSliceRows": "4",
    "spark.siltworks.rowsPerBucket": "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running(
    spark: SparkSession, jobs: Iterable[Job], data_dir: str
) -> Iterator[dict[Job, Future]]:
    """Run jobs concurrently, since they are mostly idle on tiny tables. Each future resolves to (columns, rows)."""

    def run_job(job: Job) -> tuple[list[str], list[tuple]]:
        result_df = job(spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_job, job) for job in dict.fromkeys(jobs)}
        pool.shutdown(cancel_futures=True)


@contextmanager
def failing_after_each_batch() -> Iterator[None]:
    """Inject a failure between processing and checkpointing each micro-batch, and assert that the block raises."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, handler: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        def handle_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, batch_id)
            raise RuntimeError("staged failure")

        return original_foreach_batch(writer, handle_and_fail)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(
            StreamingQueryException, match="RuntimeError: staged failure"
        ):
            yield


def get_selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return the values of `param_name` across the selected tests in the requesting module."""
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return [
        item.callspec.params[param_name]
        for item in items
        if param_name in item.callspec.params
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, converting timezone-aware timestamps to naive UTC."""
    return [tuple(map(_to_naive_utc, row.values())) for row in df.toArrow().to_pylist()]


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    assert Counter(collect_rows(actual)) == Counter(expected)


def query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the Parquet files in `data_dir` and return the columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    result: tuple[list[str], list[tuple]], data_dir: str, sql: str
) -> None:
    """Assert that `result` matches the DuckDB query, comparing floats with a tolerance and other values exactly."""
    (columns, rows), (expected_columns, expected_rows) = result, query(data_dir, sql)
    assert columns == expected_columns
    assert Counter(map(_mask_floats, rows)) == Counter(map(_mask_floats, expected_rows))
    assert _extract_floats(rows) == pytest.approx(
        _extract_floats(expected_rows), rel=1e-9
    )


def get_query_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        with redirect_stdout(StringIO()) as output:
            df.explain()
    return output.getvalue()


def get_downstream_operators(plan: str, marker: str) -> list[str]:
    """Return the operators on the path from the plan's root to the first line containing `marker`."""
    path: dict[int, str] = {}
    for line in plan.splitlines():
        if match := re.search(r"[A-Z]\w+", line):
            path = {
                indent: op for indent, op in path.items() if indent < match.start()
            } | {match.start(): match[0]}
        if marker in line:
            return list(path.values())
    raise AssertionError(f"{marker!r} is not in the plan:\n{plan}")


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows: list[tuple]) -> list[float]:
    sorted_rows = sorted(rows, key=lambda row: repr(_mask_floats(row)))
    return [value for row in sorted_rows for value in row if isinstance(value, float)]
