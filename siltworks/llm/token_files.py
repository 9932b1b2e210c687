"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map and index.

Each file is an Arrow IPC stream of record batches, followed by a footer with their offsets. Each row is one sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of booleans, false for the padding in a file's last sequence
    doc_ids         ids of the documents that end in this sequence
    doc_ends        for each of those documents, the offset just past its EOS token

Documents are concatenated in ascending id order and never span two files. The Parquet table `manifest` lists the files
in that order. Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt,
so files left by failed or duplicate attempts are never read.
"""

import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window

from siltworks.errors import ConfigurationError
from siltworks.files import Folder
from siltworks.functions.columns import column
from siltworks.llm import batches
from siltworks.llm.batches import Batches, Columns
from siltworks.llm.prefix_sums import exclusive_prefix_sum
from siltworks.llm.tokenizer import TokenizerFile
from siltworks.runtime import materialize

_FILE_STATS_SCHEMA = (
    "task int, part int, file string, n_documents long, n_tokens long, n_sequences long"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. Files roll over at `tokens_per_file`, overshooting by up to one document batch (a few MB)."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 512
    tokens_per_file: int = 128 << 20


@dataclass(frozen=True)
class _DocumentBatch:
    """A contiguous span of token ids, with the ids and end offsets of the documents that end in it."""

    tokens: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    @classmethod
    def empty(cls) -> Self:
        return cls(
            np.zeros(0, np.uint16), pa.array([], pa.int64()), np.zeros(0, np.int64)
        )

    def followed_by(self, other: Self) -> Self:
        return type(self)(
            np.concatenate([self.tokens, other.tokens]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, other.ends + len(self.tokens)]),
        )

    def cut_at(self, position: int) -> tuple[Self, Self]:
        doc_index = np.searchsorted(self.ends, position, "right")
        head = type(self)(
            self.tokens[:position], self.doc_ids[:doc_index], self.ends[:doc_index]
        )
        return head, type(self)(
            self.tokens[position:],
            self.doc_ids[doc_index:],
            self.ends[doc_index:] - position,
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    layout: TokenFileLayout,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text without truncation, append EOS, write the files to a new folder and return the manifest.

    A null or empty text produces only the EOS token. Null ids sort first; rows with duplicate ids are all written,
    ordered by text. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.has("manifest"):
        raise ConfigurationError(f"{folder} already holds token files.")
    folder, tokenizer = target.path, TokenizerFile.read(tokenizer_path)
    id_type = (
        np.uint16
        if max(tokenizer.vocabulary_size - 1, layout.end_id, layout.pad_id) < 1 << 16
        else np.uint32
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize_batches(partition: Batches) -> Iterator[_DocumentBatch]:
        encode = broadcast_tokenizer.value.text_encoder()
        for chunk in (
            batch[span]
            for batch in partition
            for span in batches.text_chunk_slices(batch["text"])
        ):
            tokens, offsets = batches.from_lists(encode(chunk["text"]))
            tokens_with_eos = np.insert(
                tokens.astype(id_type), offsets[1:], layout.end_id
            )
            yield _DocumentBatch(
                tokens_with_eos,
                chunk["doc_id"],
                offsets[1:] + np.arange(1, len(offsets)),
            )

    def write_partition(partition: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        doc_batches = tokenize_batches(partition)
        for file_index, first_batch in enumerate(doc_batches):
            name = f"part-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.arrow"
            file_stats = _write_file(
                f"{folder}/{name}", chain([first_batch], doc_batches), layout, id_type
            )
            yield [[value] for value in (partition_id, file_index, name, *file_stats)]

    texts_df = docs.select(
        column(key).cast("long").alias("doc_id"),
        batches.sanitize_text(text).alias("text"),
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    file_stats_df, _ = materialize(
        batches.map_batches(sorted_df, write_partition, _FILE_STATS_SCHEMA)
    )
    # There is only one row per file, so an unpartitioned window is safe.
    window = Window.orderBy("task", "part")
    offset_cols = {
        f"first_{unit}": exclusive_prefix_sum(f"n_{unit}s", window)
        for unit in ("token", "sequence")
    }
    file_stats_df.withColumns(offset_cols).drop("task", "part").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read `n_documents`, `n_tokens`, `n_sequences`, `first_token` and `first_sequence` for each `file`."""
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `token_bytes` (little-endian 32-bit ids).

    `start` is the document's global token offset, excluding padding.
    """
    folder = Folder(spark, folder).path

    def read_partition(partition: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in partition):
            start = entry["first_token"]
            for doc_batch in _read_file(f"{folder}/{entry['file']}"):
                offsets = np.concatenate([[0], doc_batch.ends])
                buffers = map(
                    pa.py_buffer,
                    [(4 * offsets).astype(np.int32), doc_batch.tokens.astype("<u4")],
                )
                token_bytes = pa.Array.from_buffers(
                    pa.binary(), len(doc_batch.ends), [None, *buffers]
                )
                yield doc_batch.doc_ids, start + offsets[:-1], np.diff(
                    offsets
                ), token_bytes
                start += len(doc_batch.tokens)

    files_df = read_manifest(spark, folder).select("file", "first_token")
    partitioned_df = files_df.repartitionByRange(
        max(files_df.count(), 1), "first_token"
    )
    return batches.map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, token_bytes binary",
    )


class SequenceReader:
    """Random-access reader for training without Spark. On local disk, ids are zero-copy views of memory-mapped files."""

    def __init__(self, folder: str):
        file_system, path = _resolve_path(f"{folder}/manifest")
        manifest = (
            pq.read_table(path, filesystem=file_system)
            .sort_by("first_sequence")
            .to_pydict()
        )
        self._paths = [f"{folder}/{name}" for name in manifest["file"]]
        self._firsts = manifest["first_sequence"]
        self._length = sum(manifest["n_sequences"])
        self._readers: dict[int, pa.RecordBatchFileReader] = {}

    def __getstate__(self) -> dict:
        """Exclude open readers when pickling, so each data loader worker memory-maps the files itself."""
        return self.__dict__ | {"_readers": {}}

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of the sequence at `index`."""
        if not 0 <= index < self._length:
            raise IndexError(f"There is no sequence {index} among {self._length}.")
        file_index = bisect_right(self._firsts, index) - 1
        if file_index not in self._readers:
            self._readers[file_index] = _open_file(self._paths[file_index])
        reader = self._readers[file_index]
        batch_index, row = divmod(
            index - self._firsts[file_index],
            int(reader.schema.metadata[b"sequences_per_batch"]),
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _write_file(
    path: str,
    doc_batches: Iterable[_DocumentBatch],
    layout: TokenFileLayout,
    id_type: type,
) -> tuple[int, int, int]:
    """Write document batches until the file is full, and return its document, token and sequence counts."""
    columns = {
        "input_ids": pa.list_(pa.from_numpy_dtype(id_type), layout.sequence_length),
        "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int32()),
    }
    schema = pa.schema(
        columns, {"sequences_per_batch": str(layout.sequences_per_batch)}
    )
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    file_system, path = _resolve_path(path)
    file_system.create_dir(path.rpartition("/")[0])
    buffer = _DocumentBatch.empty()
    n_documents = 0
    n_tokens = 0
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for doc_batch in doc_batches:
            buffer = buffer.followed_by(doc_batch)
            n_documents, n_tokens = n_documents + len(doc_batch.ends), n_tokens + len(
                doc_batch.tokens
            )
            while len(buffer.tokens) > tokens_per_batch:
                full_batch, buffer = buffer.cut_at(tokens_per_batch)
                writer.write_batch(
                    pa.record_batch(_pack_sequences(full_batch, layout), schema=schema)
                )
            if n_tokens >= layout.tokens_per_file:
                break
        writer.write_batch(
            pa.record_batch(_pack_sequences(buffer, layout), schema=schema)
        )
    return n_documents, n_tokens, -(-n_tokens // layout.sequence_length)


def _pack_sequences(
    doc_batch: _DocumentBatch, layout: TokenFileLayout
) -> list[pa.Array]:
    length = layout.sequence_length
    padded = np.pad(
        doc_batch.tokens,
        (0, -len(doc_batch.tokens) % length),
        constant_values=layout.pad_id,
    )
    list_offsets = np.searchsorted(
        doc_batch.ends, np.arange(0, len(padded) + 1, length), "right"
    )
    return [
        pa.FixedSizeListArray.from_arrays(padded, length),
        pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded)) < len(doc_batch.tokens), length
        ),
        batches.to_lists(doc_batch.doc_ids, list_offsets),
        batches.to_lists(
            ((doc_batch.ends - 1) % length + 1).astype(np.int32), list_offsets
        ),
    ]


def _read_file(path: str) -> Iterator[_DocumentBatch]:
    """Yield complete documents, reading one record batch at a time."""
    reader = _open_file(path)
    buffer = _DocumentBatch.empty()
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        tokens = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        ends, offsets = batches.from_lists(batch["doc_ends"])
        ends = (
            ends
            + batches.offsets_to_parent_indices(offsets)
            * batch["input_ids"].type.list_size
        )
        buffer = buffer.followed_by(
            _DocumentBatch(tokens, batch["doc_ids"].flatten(), ends)
        )
        if len(buffer.ends):
            complete_docs, buffer = buffer.cut_at(buffer.ends[-1])
            yield complete_docs


def _open_file(path: str) -> pa.RecordBatchFileReader:
    file_system, path = _resolve_path(path)
    return pa.ipc.open_file(file_system.open_input_file(path))


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and path."""
    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
