"""Text quality classifier: an additive model over character, word, line and repetition features.

The features need no word list, so one model works for any language that separates words with spaces.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siltworks.llm import training
from siltworks.llm.additive_model import AdditiveModel, AdditiveSettings
from siltworks.llm.characters import SYMBOLS, ByteCounts
from siltworks.llm.training import share
from siltworks.llm.words import Words


def measure_quality(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the quality features, keyed by name. All features are 0 for an empty text."""
    return (
        _character_measures(ByteCounts.of(texts))
        | _word_measures(Words.split(texts))
        | _line_measures(texts)
    )


def measure_names() -> list[str]:
    return list(measure_quality(pa.array([""])))


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 40_000,
        settings: AdditiveSettings = AdditiveSettings(),
        key: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Train on at most `max_examples` documents labelled 0 or 1. Only their features are collected to the driver.

        If all examples have the same class, every text gets that class. With no examples, every text scores 0.5.
        """
        examples = training.sample_examples(
            docs, labels, label, max_examples, key, text
        )
        dataset = training.collect_examples(
            training.with_features(examples, _extract_features), len(measure_names())
        )
        return cls(AdditiveModel.fit(*dataset, settings))

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add `score`, the probability that the text is high quality, and `predicted`, 1 if `score >= threshold`.

        The score depends only on the full text, and null is treated as empty. Rows are scored independently without a
        shuffle, so duplicates are preserved and empty input stays empty. Columns with those two names are overwritten.
        """
        return training.with_scores(docs, self.probabilities, text, threshold)

    def keep_good(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows for which `score` predicts 1, unchanged."""
        return docs.filter(
            training.score_column(docs, self.probabilities, text) >= threshold
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.model.probabilities(_extract_features(texts))

    def explain(self, text: str) -> dict[str, float]:
        """Return the log-odds contribution of each feature and feature pair for one text, most negative first."""
        names = measure_names()
        contributions = self.model.contributions(_extract_features(pa.array([text])))[
            :, 0
        ]
        term_names = (
            " x ".join(names[feature] for feature in term.features)
            for term in self.model.terms
        )
        return dict(
            sorted(zip(term_names, contributions.tolist()), key=lambda item: item[1])
        )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(measure_quality(texts).values()))


def _character_measures(counts: ByteCounts) -> dict[str, np.ndarray]:
    return {
        "letter_rate": share(
            counts.count(string.ascii_letters) + counts.beyond_ascii, counts.characters
        ),
        "capital_share": counts.capital_share,
        "digit_rate": counts.rate(string.digits),
        "symbol_rate": counts.rate(SYMBOLS),
        "exclamation_rate": counts.rate("!?"),
        "full_stop_rate": counts.rate("."),
        "comma_rate": counts.rate(",;:"),
        "byte_entropy": counts.entropy,
    }


def _word_measures(words: Words) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words.distinct).to_numpy()
    trimmed = pc.ascii_trim(words.distinct, ".,;:")
    deduped, frequencies = words.once_per_text()
    max_frequency = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequency, deduped.owners, frequencies)

    def repeats_at_lag(lag: int) -> np.ndarray:
        is_repeat = np.zeros(len(words.ids), bool)
        is_repeat[lag:] = words.ids[lag:] == words.ids[:-lag]
        is_repeat[lag:] &= words.owners[lag:] == words.owners[:-lag]
        return is_repeat

    totals = {
        "word_length": words.total(lengths),
        "short_word_share": words.total(lengths <= 3),
        "long_word_share": words.total(lengths > 20),
        "plain_word_share": words.total(pc.utf8_is_alpha(trimmed)),
        "shouted_word_share": words.total(pc.utf8_is_upper(words.distinct)),
        "distinct_word_share": deduped.counts,
        "top_word_share": np.maximum(max_frequency - 1, 0),
        "doubled_word_share": words.total_by_position(repeats_at_lag(1)),
        "echoed_word_share": words.total_by_position(
            repeats_at_lag(2) | repeats_at_lag(3) | repeats_at_lag(4)
        ),
    }
    return {"log_words": np.log1p(words.counts)} | {
        name: share(total, words.counts) for name, total in totals.items()
    }


def _line_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.of(pc.split_pattern(texts, "\n"))
    lengths, (deduped, _) = pc.binary_length(lines.distinct), lines.once_per_text()
    last_characters = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.distinct), -1
    )
    return {
        "log_line_length": np.log1p(share(lines.total(lengths), lines.counts)),
        "finished_line_share": share(
            lines.total(pc.is_in(last_characters, pa.array(list('.!?"')))), lines.counts
        ),
        "repeated_line_share": share(
            lines.total(lengths) - deduped.total(lengths), lines.total(lengths)
        ),
    }
