"""Shared utilities for embedding operators."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import column
from siltworks.llm.batches import binary_to_matrix, lists_to_matrix, matrix_to_binary

# Far exceeds the floating-point error of an angle, even near zero.
ANGLE_TOLERANCE = 1e-6
_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class Directions:
    """Non-zero float64 vectors and their L2 norms."""

    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray, dimensions: int) -> Self:
        """Load vectors, each scaled by a power of two to avoid norm overflow or underflow while preserving cosines."""
        vectors = lists_to_matrix(lists, dimensions).astype(np.float64)
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        scaled = np.ldexp(vectors, -exponents)
        return cls(scaled, np.linalg.norm(scaled, axis=1))

    @classmethod
    def of_codes(cls, codes: pa.BinaryArray, dimensions: int) -> Self:
        vectors = binary_to_matrix(codes, dimensions, np.int8).astype(np.float64)
        return cls(vectors, np.linalg.norm(vectors, axis=1))

    def codes(self) -> pa.BinaryArray:
        """Quantize to int8 by scaling each vector to a maximum absolute value of 127 and rounding."""
        max_abs = np.abs(self.vectors).max(axis=1, keepdims=True)
        return matrix_to_binary(np.rint(127 * self.vectors / max_abs).astype(np.int8))

    def rounding_angles(self) -> np.ndarray:
        """Return the maximum angular error of each quantized vector, given an error of at most 0.5 per component."""
        sines = 0.5 * np.sqrt(self.vectors.shape[1]) / self.lengths
        return np.arcsin(np.minimum(sines, 1)) + ANGLE_TOLERANCE

    def __getitem__(self, rows: slice) -> Self:
        return type(self)(self.vectors[rows], self.lengths[rows])

    def cosines(self, other: Self) -> np.ndarray:
        return self.vectors @ other.vectors.T / (self.lengths[:, None] * other.lengths)


def vectors_per_broadcast(dimensions: int) -> int:
    """Return the number of float64 vectors to send in one broadcast."""
    return max(_BROADCAST_BYTES // (8 * dimensions), 1)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        F.lit(False),
    )


def deduplicate_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Return one `id`, `vector` row per non-null id, keeping the maximum vector among duplicates."""
    renamed = rows.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    return (
        renamed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
