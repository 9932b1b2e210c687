"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.files import Folder
from siltworks.functions.columns import column
from siltworks.runtime import scratch_folder

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Arrays = Iterator[pa.Array]
Columns = Sequence[np.ndarray | pa.Array | list]


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def map_column(
    spark: SparkSession,
    input_col: Column,
    func: Callable[[Arrays], Arrays],
    return_type: str,
) -> Column:
    """Apply `func` as a scalar Arrow UDF. It is called once per task, so it can cache state across batches."""
    ship_package(spark)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(arrays)

    # Mark as nondeterministic so Spark does not inline the UDF into every filter and field access that uses it.
    return F.arrow_udf(run, return_type).asNondeterministic()(input_col)


def map_texts(
    spark: SparkSession,
    text_col: str,
    func: Callable[[Arrays], Arrays],
    return_type: str,
) -> Column:
    """Apply `map_column` to sanitized text in chunks of a few megabytes. Individual texts are never split."""

    def run_chunked(arrays: Arrays) -> Arrays:
        return func(
            texts[chunk] for texts in arrays for chunk in text_chunk_slices(texts)
        )

    return map_column(spark, sanitize_text(text_col), run_chunked, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column arrays in `schema` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any with the same name. The struct is evaluated once."""
    tmp_col = f"fields_{uuid.uuid4().hex}"
    return (
        df.withColumn(tmp_col, struct)
        .withColumns({name: F.col(tmp_col)[name] for name in fields})
        .drop(tmp_col)
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices that each cover about `CHUNK_BYTES` of the given text columns."""
    return chunk_slices(
        sum(pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns),
        CHUNK_BYTES,
    )


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric keys so no group spans two batches. Yield each batch with its group offsets.

    This has far less per-group overhead than `applyInArrow`. The caller must bound the group size.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = np.flatnonzero(
            run_starts(*(batch[key].to_numpy() for key in keys))
        )
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], group_starts
        remainder = batch[group_starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, remainder.num_rows])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, right-padding with zeros to `width`."""
    values, offsets = from_lists(lists)
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_to_matrix(rows: pa.BinaryArray, width: int, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), width
    )


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert a string array to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per session, so it does not have to be installed there."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    filename = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{filename}")
