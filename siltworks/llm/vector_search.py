"""Exact top-k inner product search using a vector approximation file (VA-file; Weber, Schek and Blott, 1998).

Each dimension is split into roughly equal-frequency cells, and each vector is approximated by its cell indices.
Scanning the approximations gives a lower and an upper bound on each candidate's score; the upper bound corresponds to
the lower bound on distance. Exact vectors are then scored in order of that bound until no other can enter the top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.errors import ConfigurationError
from siltworks.llm.batches import (
    Batches,
    Columns,
    binary_to_matrix,
    lists_to_matrix,
    map_batches,
    matrix_to_binary,
)
from siltworks.llm.vectors import is_finite, deduplicate_vectors
from siltworks.runtime import materialize

# Scores are clamped to this magnitude, just below the int64 limit.
MAX_SCORE = 9 * 10**18
# Bounds are computed in floating point and widened by this relative tolerance, which far exceeds the rounding error.
_ROUNDING_TOLERANCE = 1e-9
_QUERIES_PER_SCAN = 128
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if any component is null or not finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


@dataclass(frozen=True)
class QuantizationGrid:
    """Cell boundaries: cell `c` of dimension `d` is `[marks[d, c], marks[d, c + 1])`; the last includes its end."""

    marks: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.marks)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, boundaries in enumerate(self.marks):
            cells[:, dimension] = np.searchsorted(
                boundaries[1:-1], vectors[:, dimension], "right"
            )
        return cells

    def boxes(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and per-dimension half-width of each vector's bounding box."""
        low = self.marks[:, :-1].astype(float)
        high = self.marks[:, 1:].astype(float)
        high[:, :-1] -= 1
        centres = (low + high) / 2
        half_widths = (high - low) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(low) + np.abs(high)
        )
        return (
            centres[np.arange(self.dimensions), cells],
            half_widths[np.arange(self.dimensions), cells],
        )


class ShardSearch:
    """Top-k search over one shard of the index. `exact_reads` counts the vectors that were scored exactly."""

    def __init__(
        self,
        grid: QuantizationGrid,
        ids: np.ndarray,
        cells: np.ndarray,
        vectors: np.ndarray,
    ):
        self._ids, self._vectors = ids, vectors
        self._centres, self._reach = grid.boxes(cells)
        self.exact_reads = 0

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> np.ndarray:
        """Return the top `k` hits for each query as rows of (query id, id, score)."""
        hits = []
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            chunk = slice(start, start + _QUERIES_PER_SCAN)
            estimates = queries[chunk] @ self._centres.T
            margins = np.abs(queries[chunk]) @ self._reach.T
            for query_id, query, estimate, margin in zip(
                query_ids[chunk], queries[chunk], estimates, margins
            ):
                rows = (
                    np.flatnonzero(self._ids != query_id)
                    if skip_own_id
                    else np.arange(len(self._ids))
                )
                bounds = (
                    bound[rows].clip(-MAX_SCORE, MAX_SCORE)
                    for bound in (estimate - margin, estimate + margin)
                )
                top_k, scores = self._refine(query, rows, *bounds, k)
                hits.append(
                    np.column_stack(
                        [np.full(len(top_k), query_id), self._ids[top_k], scores]
                    )
                )
        return np.concatenate(hits)

    def _refine(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            is_candidate = upper_bounds >= np.partition(lower_bounds, -k)[-k]
            rows = rows[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
        order = np.argsort(-upper_bounds)
        top_k = rows[:0]
        scores = np.zeros(0, np.int64)
        read_count = 0
        while read_count < len(order) and (
            len(top_k) < k or upper_bounds[order[read_count]] >= scores[-1]
        ):
            batch = rows[order[read_count : 2 * read_count + k]]
            top_k = np.append(top_k, batch)
            scores = np.append(scores, _exact_scores(self._vectors[batch], query))
            best = np.lexsort((self._ids[top_k], -scores))[:k]
            top_k = top_k[best]
            scores = scores[best]
            read_count = read_count + len(batch)
        self.exact_reads += read_count
        return top_k, scores


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index. `rows` holds each vector's `id`, `cells` (one byte per dimension) and exact integer `vector`."""

    rows: DataFrame
    row_count: int
    grid: QuantizationGrid

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        bits: int = 7,
    ) -> Self:
        """Index integer vectors with `2 ** bits` cells per dimension, using quantiles over all rows as boundaries.

        Rows with a null id, a null vector or a null component are dropped. Rows are deduplicated by id, keeping the
        maximum vector. Shorter vectors are zero-padded.
        """
        if not 1 <= bits <= 8:
            raise ConfigurationError("A cell number has 1 to 8 bits.")
        prepared, metrics = materialize(_prepare_vectors(vectors, key, vector))
        grid = _quantile_grid(prepared, 2**bits)

        def assign_cells(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                cells = grid.cells(lists_to_matrix(batch["vector"], grid.dimensions))
                yield batch["id"], matrix_to_binary(cells), batch["vector"]

        return cls(
            map_batches(
                prepared, assign_cells, "id long, cells binary, vector array<long>"
            ),
            metrics["rows"],
            grid,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        skip_own_id: bool = False,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return up to `k` top-scoring hits per query, with columns query_id, rank (1-based), id and score.

        Ties are broken by ascending id, and scores are clamped to `MAX_SCORE`. Queries are filtered and deduplicated
        like indexed vectors, and the result is empty if either side is. Other columns are ignored. Each task compares
        at most about `block_rows` vectors with as many queries and returns `k` rows per query, so neither side has to
        fit in memory.
        """
        queries, metrics = materialize(_prepare_vectors(queries, key, vector))
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        shards = max(math.ceil(self.row_count / block_rows), parallelism)
        blocks = metrics["rows"] // block_rows + 1
        grid = self.grid

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not shard.num_rows or not block.num_rows:
                return _HITS_SCHEMA.empty_table()
            shard_vectors = lists_to_matrix(
                shard["vector"].combine_chunks(), grid.dimensions
            )
            query_vectors = lists_to_matrix(
                block["vector"].combine_chunks(), grid.dimensions
            )
            cells = binary_to_matrix(
                shard["cells"].combine_chunks(), grid.dimensions, np.uint8
            )
            search = ShardSearch(grid, shard["id"].to_numpy(), cells, shard_vectors)
            return pa.table(
                list(
                    search.top(block["id"].to_numpy(), query_vectors, k, skip_own_id).T
                ),
                schema=_HITS_SCHEMA,
            )

        # Query components beyond the index's dimensions would only be multiplied by zero.
        truncated = queries.withColumn("vector", F.slice("vector", 1, grid.dimensions))
        by_shard = _assign_and_replicate(
            self.rows, "shard", shards, "block", blocks
        ).groupBy("shard", "block")
        by_block = _assign_and_replicate(
            truncated, "block", blocks, "shard", shards
        ).groupBy("shard", "block")
        hits = by_shard.cogroup(by_block).applyInArrow(
            search_tile, "query_id long, id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
            F.col("rank") <= k
        )


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    int_vectors = deduplicate_vectors(df, key, vector).withColumn(
        "vector", F.col("vector").cast("array<long>")
    )
    return int_vectors.filter(is_finite(F.col("vector")))


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute clamped inner products. Intermediate overflow wraps around, so any result that fits int64 is exact."""
    estimates = vectors.astype(float) @ query
    return np.where(
        np.abs(estimates) < MAX_SCORE,
        vectors @ query,
        np.sign(estimates).astype(np.int64) * MAX_SCORE,
    )


def _quantile_grid(vectors: DataFrame, cell_count: int) -> QuantizationGrid:
    """Build a grid from per-dimension quantiles. The outer boundaries cover all values and the zero used as padding."""
    quantiles = F.percentile_approx(
        "value", [cell / cell_count for cell in range(1, cell_count)], 4 * cell_count
    )
    boundaries = F.concat(
        F.expr("array(least(min(value), 0))"),
        quantiles,
        F.expr("array(greatest(max(value), 0))"),
    )
    values = vectors.select(F.posexplode("vector").alias("dimension", "value"))
    by_dimension = sorted(values.groupBy("dimension").agg(boundaries).collect())
    return QuantizationGrid(
        np.array([row[1] for row in by_dimension], np.int64).reshape(-1, cell_count + 1)
    )


def _assign_and_replicate(
    df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
) -> DataFrame:
    """Hash each row into a bucket by id, then replicate it once for each bucket on the other side of the cogroup."""
    bucketed = df.withColumn(
        bucket_col, F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
    )
