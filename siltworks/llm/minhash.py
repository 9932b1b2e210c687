"""Word shingles, MinHash samples and odd sketches, computed on batches of a few megabytes of text.

An odd sketch flips one bit for each MinHash sample (Mitzenmacher, Pagh and Pham, 2014). Samples that two documents
share cancel in the XOR of their sketches, leaving all bits to estimate how many samples differ. This makes the
estimate most accurate at high similarities, where it matters most.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siltworks.errors import ConfigurationError
from siltworks.llm.batches import (
    matrix_to_lists,
    sizes_to_offsets,
    offsets_to_parent_indices,
    chunk_slices,
    run_starts,
)
from siltworks.llm.words import Words

SIGNATURE_TYPE = "struct<n_shingles: long, fingerprint: binary, bands: array<long>, sketch: array<long>>"

# The constants of the SplitMix64 generator.
_INCREMENT, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8"
)
# Shingles per chunk, sized to stay in the CPU cache while all permutations are applied.
_CACHED_SHINGLES = 1 << 16
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Sets:
    """A ragged array of sets. Set `i` is `values[offsets[i]:offsets[i + 1]]`, with no duplicates."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> Self:
        """Return the 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

        A non-empty text with fewer than `width` words produces a single shingle.
        """
        words = Words.split(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that shingles do not cross into the next one.
        padded = np.insert(
            word_hashes[words.ids], np.repeat(words.offsets[1:], width), 0
        )
        shingles = np.zeros(len(padded), np.uint64)
        for shift in range(width):
            shingles *= _INCREMENT
            shingles[: len(shingles) - shift] += padded[shift:]
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        counts = np.where(
            words.counts < width, np.minimum(words.counts, 1), words.counts - width + 1
        )
        sorted_shingles = np.concatenate(
            [np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)]
        )
        unique_indices = np.flatnonzero(
            run_starts(
                sorted_shingles, offsets_to_parent_indices(sizes_to_offsets(counts))
            )
        )
        return cls(
            sorted_shingles[unique_indices],
            np.searchsorted(unique_indices, sizes_to_offsets(counts)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def members(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def part(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def intersection_sizes(self, other: Self) -> np.ndarray:
        """Return pairwise intersection sizes, with a row per set in `self` and a column per set in `other`.

        The diagonal is not meaningful when `other` is `self`.
        """
        if other is self:
            sorted_values = np.sort(self.values)
            shared = np.unique(sorted_values[~run_starts(sorted_values)])
        else:
            shared = np.intersect1d(self.values, other.values)
        sizes = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        left = self._occurrences(shared)
        right = other._occurrences(shared)
        for start in range(0, len(shared), _MATRIX_COLUMNS):
            columns = range(start, min(start + _MATRIX_COLUMNS, len(shared)))
            product = (
                _build_indicator_matrix(*left, len(self.sizes), columns)
                @ _build_indicator_matrix(*right, len(other.sizes), columns).T
            )
            sizes += product.astype(np.int64)
        return sizes

    def _occurrences(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set indices, target indices) for all occurrences of the sorted `targets`, ordered by target."""
        target_indices = np.searchsorted(targets, self.values)
        matches = np.flatnonzero(
            target_indices < np.searchsorted(targets, self.values, "right")
        )
        matches = matches[np.argsort(target_indices[matches])]
        return offsets_to_parent_indices(self.offsets)[matches], target_indices[matches]


@dataclass(frozen=True)
class MinHasher:
    """Computes `samples` MinHash values per set.

    The leading values form the LSH band keys, and all values are folded into an odd sketch of `bits` bits. With the
    defaults, the probability that a pair shares no band is 1 in 50,000 at similarity 0.75 and 1 in 8 million at 0.8.
    """

    samples: int = 512
    bits: int = 1024
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.bands * self.band_rows > self.samples:
            raise ConfigurationError(
                f"{self.bands} bands of {self.band_rows} need more than {self.samples} samples."
            )
        if self.bits < 64 or self.bits % 64:
            raise ConfigurationError(
                "A sketch has to be a whole number of 64-bit words."
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity shares no LSH band (a false negative)."""
        return (1 - similarity**self.band_rows) ** self.bands

    def summarize(self, sets: Sets) -> pa.StructArray:
        """Return one `SIGNATURE_TYPE` struct per set. Equal fingerprints mean equal sets."""
        band_keys, sketches = [], []
        for rows in chunk_slices(sets.sizes + self.samples // 8, _CACHED_SHINGLES):
            samples = self._samples(sets.part(rows))
            banded = samples[:, : self.bands * self.band_rows].reshape(
                -1, self.bands, self.band_rows
            )
            band_keys.append(banded.sum(axis=2).view(np.int64))
            sketches.append(self._fold(samples))
        fingerprints = [
            xxhash.xxh3_128_digest(sets.members(index))
            for index in range(len(sets.sizes))
        ]
        list_arrays = (
            matrix_to_lists(np.concatenate(chunks)) for chunks in (band_keys, sketches)
        )
        field_names = ["n_shingles", "fingerprint", "bands", "sketch"]
        return pa.StructArray.from_arrays(
            [sets.sizes, pa.array(fingerprints, pa.binary()), *list_arrays], field_names
        )

    def similarity(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        differing_samples = (
            -self.bits
            / 2
            * np.log(np.maximum(1 - 2 * hamming_distances / self.bits, 1e-9))
        )
        return np.maximum(1 - differing_samples / (2 * self.samples), 0)

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of the similarity estimate, from MinHash sampling and sketch bit collisions."""
        differing_samples = 2 * self.samples * (1 - similarity)
        sampling_variance = 4 * self.samples * similarity * (1 - similarity)
        collision_variance = (
            self.bits / 4 * math.expm1(4 * differing_samples / self.bits)
            - differing_samples
        )
        return math.sqrt(sampling_variance + collision_variance) / (2 * self.samples)

    def _samples(self, sets: Sets) -> np.ndarray:
        """For each set and permutation, hash the minimum permuted value together with the permutation index."""
        permutation_ids = np.arange(self.samples, dtype=np.uint64)
        values = _mix_bits(sets.values).astype(np.uint32)
        is_nonempty = sets.sizes > 0
        starts = sets.offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.samples, len(starts)), np.uint32)
        for row, multiplier in zip(
            min_hashes, _mix_bits(permutation_ids).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        samples = np.zeros((len(is_nonempty), self.samples), np.uint64)
        samples[is_nonempty] = min_hashes.T
        return _mix_bits(samples << 32 | permutation_ids)

    def _fold(self, samples: np.ndarray) -> np.ndarray:
        bit_indices = (samples % self.bits).astype(np.int64) + self.bits * np.arange(
            len(samples)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=self.bits * len(samples)) & 1
        )
        return (
            np.packbits(parities.astype(bool)).view(np.int64).reshape(len(samples), -1)
        )


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each sketch in `left` and each sketch in `right`."""
    return np.bitwise_count((left[:, None] ^ right[None]).view(np.uint64)).sum(axis=2)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values + _INCREMENT
    values = (values ^ values >> 30) * _FIRST_MIXER
    values = (values ^ values >> 27) * _SECOND_MIXER
    return values ^ values >> 31


def _build_indicator_matrix(
    row_indices: np.ndarray, col_indices: np.ndarray, row_count: int, columns: range
) -> np.ndarray:
    in_range = slice(*np.searchsorted(col_indices, [columns.start, columns.stop]))
    matrix = np.zeros((row_count, len(columns)), np.float32)
    matrix[row_indices[in_range], col_indices[in_range] - columns.start] = 1
    return matrix
