"""Toxicity lexicons: short built-in word lists, and a lexicon of words and stems learned from labelled texts."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.llm.batches import Batches, Columns, map_batches, text_chunk_slices
from siltworks.llm.words import Words

# Common abusive English words, useful when labels are scarce. Other languages rely on the learned lexicon.
BUILTIN_LEXICONS = {
    "insult": "idiot idiots moron morons imbecile stupid dumb fool loser losers jerk scum pathetic worthless".split(),
    "profanity": "damn crap shit bullshit fuck fucking ass asshole bitch bastard".split(),
    "threat": "kill murder die shoot stab strangle punch hurt destroy hate".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú usted tus"
).split()

_STEM_LENGTHS = range(3, 9)
# End-of-word marker that distinguishes a whole word from a stem with the same spelling.
_WORD_END = " "
# Pseudocount that smooths a term's toxic share towards the overall fraction of toxic texts.
_PRIOR_COUNT = 2
_MIN_TOXIC_TEXTS = 2


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip leading and trailing punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words), string.punctuation).cast(pa.string())


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, each with its toxic share: the smoothed fraction of its occurrences found in toxic texts."""

    terms: pa.Array
    shares: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the highest toxic share among each normalized word's terms, or 0 if none match."""
        shares = np.append(self.shares, 0)
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in _extract_terms(words)
        )
        return np.maximum.reduce([shares[indices] for indices in term_indices])


@dataclass(frozen=True)
class TermCounts:
    """Term statistics: `texts[term, fold, label]` is the document frequency and `examples[label]` the class size.

    `uses` counts a text once per distinct word containing the term. This separates families of abusive words from
    rare words that a few toxic texts share by chance, while ignoring repetitions of the same word.
    """

    terms: pa.Array
    texts: np.ndarray
    uses: np.ndarray
    examples: np.ndarray

    @classmethod
    def gather(
        cls,
        examples: DataFrame,
        folds: int,
        max_terms: int | None = None,
        least_share: float = 0.0,
    ) -> Self:
        """Count terms in rows of `text`, `fold` and `label`, and collect the lexicon candidates to the driver.

        A term qualifies if its toxic share reaches `least_share` over all folds or with any one fold held out.
        If `max_terms` is set, keep at most that many terms, highest shares first.
        """
        counts_by_label = dict(examples.groupBy("label").count().collect())
        totals = np.array([counts_by_label.get(label, 0) for label in (0, 1)])
        base_rate = float(totals[1] / max(totals.sum(), 1))
        train_splits = (
            [fold for fold in range(folds) if fold != holdout]
            for holdout in (None, *range(folds))
        )
        share = F.greatest(
            *(_toxic_share(train_folds, base_rate) for train_folds in train_splits)
        )
        candidates_df = (
            _count_terms(examples, folds)
            .withColumn("share", share)
            .filter(F.col("share") >= least_share)
        )
        if max_terms is not None:
            candidates_df = candidates_df.orderBy(F.desc("share"), "term").limit(
                max_terms
            )
        table = candidates_df.toArrow().sort_by("term")
        counts = np.column_stack(
            [table[name].to_numpy() for name in _count_column_names(folds)]
        ).reshape(-1, 2, folds, 2)
        return cls(
            table["term"].combine_chunks().cast(pa.string()),
            counts[:, 0],
            counts[:, 1],
            totals,
        )

    def lexicon(self, least_share: float, without_fold: int | None = None) -> Lexicon:
        train_folds = [
            fold for fold in range(self.texts.shape[1]) if fold != without_fold
        ]
        doc_freq = self.texts[:, train_folds].sum(axis=1)
        term_freq = self.uses[:, train_folds].sum(axis=1)
        base_rate = self.examples[1] / max(self.examples.sum(), 1)
        shares = (term_freq[:, 1] + _PRIOR_COUNT * base_rate) / (
            term_freq.sum(axis=1) + _PRIOR_COUNT
        )
        is_selected = (shares >= least_share) & (doc_freq[:, 1] >= _MIN_TOXIC_TEXTS)
        return Lexicon(self.terms.filter(is_selected), shares[is_selected])


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield an array of stems for each length, then the whole words. A stem is null if the word is too short."""
    terminated = pc.binary_join_element_wise(words, _WORD_END, "")
    lengths = pc.utf8_length(terminated)
    null_term = pa.scalar(None, pa.string())
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_slice_codeunits(terminated, 0, length),
            null_term,
        )
    yield terminated


def _distinct_terms_per_text(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield each text's distinct terms, one length at a time, with the count of distinct normalized words per term."""
    for chunk in (
        batch[rows] for batch in batches for rows in text_chunk_slices(batch["text"])
    ):
        words = Words.split(chunk["text"])
        normalized, _ = words.respelled(normalize_words(words.distinct)).once_per_text()
        for terms in _extract_terms(normalized.distinct):
            yield chunk, *normalized.respelled(terms).once_per_text()


def _count_column_names(folds: int) -> list[str]:
    return [
        f"{metric}_{fold}_{label}"
        for metric in ("texts", "uses")
        for fold in range(folds)
        for label in (0, 1)
    ]


def _count_terms(examples: DataFrame, folds: int) -> DataFrame:
    """Return one row per `term` with its `texts` and `uses` counts by fold and label."""
    columns = _count_column_names(folds)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for chunk, terms, word_counts in _distinct_terms_per_text(batches):
            doc_freq, term_freq = np.zeros(
                (2, 2 * folds, len(terms.distinct)), np.int32
            )
            indices = (2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy())[
                terms.owners
            ], terms.ids
            np.add.at(doc_freq, indices, 1)
            np.add.at(term_freq, indices, word_counts)
            yield terms.distinct, *doc_freq, *term_freq

    counts_df = map_batches(
        examples,
        count_partition,
        ", ".join(["term string", *(f"{name} int" for name in columns)]),
    )
    return (
        counts_df.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )


def _toxic_share(folds: list[int], base_rate: float) -> Column:
    """Return a term's smoothed toxic share over `folds`, or null if too few of their toxic texts contain it."""

    def sum_folds(metric: str, label: int) -> Column:
        return sum((F.col(f"{metric}_{fold}_{label}") for fold in folds), F.lit(0))

    share = (sum_folds("uses", 1) + _PRIOR_COUNT * base_rate) / (
        sum_folds("uses", 0) + sum_folds("uses", 1) + _PRIOR_COUNT
    )
    return F.when(sum_folds("texts", 1) >= _MIN_TOXIC_TEXTS, share)
