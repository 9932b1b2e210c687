"""Dictionary-encoded texts, so that each distinct word is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.functions.columns import column
from siltworks.llm.batches import (
    from_lists,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    to_lists,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_CACHED_WORDS = 1_000_000


def word_count(text_col: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(column(text_col), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text `i` consists of `distinct[ids[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def of(cls, tokens: pa.ListArray) -> Self:
        """Build from one token list per text, dropping empty strings."""
        encoded = pc.dictionary_encode(tokens.flatten())
        offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
        vocabulary = encoded.dictionary
        ids = encoded.indices.to_numpy()
        if (empty_id := pc.index(vocabulary, "").as_py()) >= 0:
            empty_indices = np.flatnonzero(ids == empty_id)
            vocabulary = pa.concat_arrays(
                [vocabulary[:empty_id], vocabulary[empty_id + 1 :]]
            )
            ids = np.delete(ids - (ids > empty_id), empty_indices)
            offsets = offsets - np.searchsorted(empty_indices, offsets)
        return cls(vocabulary, ids, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word occurrence."""
        return offsets_to_parent_indices(self.offsets)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum values over the words of each text, given one integer or boolean per distinct word."""
        return self.total_by_position(np.asarray(word_values)[self.ids])

    def total_by_position(self, occurrence_values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.counts), np.int64)
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            occurrence_values, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def respelled(self, replacements: pa.Array) -> Self:
        """Replace each distinct word, merging vocabulary entries that map to the same replacement."""
        encoded = replacements.dictionary_encode(null_encoding="encode")
        return type(self)(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.offsets
        )

    def once_per_text(self) -> tuple[Self, np.ndarray]:
        """Deduplicate the words within each text and return them with their term frequencies."""
        keys = np.sort(self.owners << 32 | self.ids)
        starts = np.flatnonzero(run_starts(keys))
        deduplicated = type(self)(
            self.distinct,
            keys[starts].astype(np.int32),
            np.searchsorted(starts, self.offsets),
        )
        return deduplicated, np.diff(starts, append=len(keys))

    def expand(self, lists_by_word: pa.ListArray) -> pa.ListArray:
        """Map each word to its list and concatenate the lists within each text."""
        values, offsets = from_lists(lists_by_word.take(self.ids))
        return to_lists(values, offsets[self.offsets])


class WordCache:
    """Memoizes a vectorized function of words. Nothing is evicted: once full, it stops caching new words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = MAX_CACHED_WORDS
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[: self._capacity]
        self._results = results[: self._capacity]
        return results.take(indices)
