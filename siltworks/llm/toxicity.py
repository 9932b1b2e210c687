"""Toxicity classification with calibrated boosted trees over a small set of dense text features.

The features cover lexicon term density, proximity of those terms to second-person pronouns, capitalization,
punctuation and obfuscated spellings. Training features are computed with out-of-fold lexicons to avoid target
leakage, so the trees rely on the learned lexicon only as far as it generalizes to unseen texts.
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm import training
from siltworks.llm.batches import to_python_strings, sanitize_text
from siltworks.llm.boosted_trees import BoostingSettings, CalibratedForests
from siltworks.llm.characters import SYMBOLS, ByteCounts
from siltworks.llm.lexicons import (
    BUILTIN_LEXICONS,
    SECOND_PERSON,
    Lexicon,
    TermCounts,
    normalize_words,
)
from siltworks.llm.training import share
from siltworks.llm.words import Words
from siltworks.runtime import materialize, union_all

# Toxic-usage rate thresholds for the learned lexicon's tiers. Words at or above the middle tier count as abusive.
_TIERS = (0.35, 0.5, 0.65, 0.8, 0.92)
_LEXICON_FOLDS = 5
_NEARBY_WORDS = 4
# Map leetspeak digits and symbols back to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^[013457]\pL{3}|^(\pL[._-]){2,}\pL"
_ELONGATION_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_REPEATED_CHAR = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class ToxicityMeasures:
    """Feature extractor based on static word lists and a learned lexicon. All features are 0 for an empty text."""

    given: Mapping[str, Sequence[str]]
    learnt: Lexicon

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return np.column_stack(list(self.by_name(texts).values()))

    def by_name(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.split(texts)
        byte_counts = ByteCounts.of(texts)
        terms, is_obfuscated = _deobfuscate(normalize_words(words.distinct))
        weights, (unique_words, _) = self.learnt.weigh(terms), words.once_per_text()
        lexicon_masks = {
            name: _is_in(terms, entries) for name, entries in self.given.items()
        }
        is_abusive = np.logical_or.reduce(
            [weights >= _TIERS[len(_TIERS) // 2], *lexicon_masks.values()]
        )

        features = {"log_words": np.log1p(words.counts)}
        for name, in_lexicon in (
            lexicon_masks | {f"learnt_{tier}": weights >= tier for tier in _TIERS}
        ).items():
            features[f"{name}_density"] = share(words.total(in_lexicon), words.counts)
            features[f"{name}_variety"] = unique_words.total(in_lexicon) / np.sqrt(
                1 + unique_words.counts
            )
        is_pronoun = _is_in(terms, SECOND_PERSON)
        match_counts = {
            "abuse_density": words.total(is_abusive),
            "second_person_density": words.total(is_pronoun),
            "addressed_abuse_density": words.total_by_position(
                is_abusive[words.ids] & _is_near(words, is_pronoun)
            ),
            "shouted_word_share": words.total(pc.utf8_is_upper(words.distinct)),
            "piled_punctuation_rate": words.total(
                pc.match_substring_regex(words.distinct, "[!?]{2}")
            ),
            "disguised_word_rate": words.total(is_obfuscated),
            "disguised_abuse_rate": words.total(is_obfuscated & is_abusive),
        }
        features |= {
            name: share(count, words.counts) for name, count in match_counts.items()
        }
        return features | {
            "capital_share": byte_counts.capital_share,
            "exclamation_rate": byte_counts.rate("!?"),
            "symbol_rate": byte_counts.rate(SYMBOLS),
        }


@dataclass(frozen=True)
class ToxicityClassifier:
    measures: ToxicityMeasures
    model: CalibratedForests

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_examples: int = 30_000,
        max_terms: int | None = None,
        lexicons: Mapping[str, Sequence[str]] = BUILTIN_LEXICONS,
        settings: BoostingSettings = BoostingSettings(),
        key: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Train on at most `max_examples` documents labelled 0 or 1 in `labels`.

        The driver collects only their features and the counts of terms that reach a tier; `max_terms`, if set, keeps the
        most toxic of those terms. Single-class data always predicts that class; with no examples, every text scores 0.
        """
        sampled_df = training.sample_examples(
            docs, labels, label, max_examples, key, text
        )
        # Deduplicate texts, otherwise every rare word in a heavily duplicated text would look predictive.
        deduped_df = sampled_df.groupBy(
            sanitize_text("text").alias("text"), "label"
        ).agg(F.min("id").alias("id"))
        examples_df, _ = materialize(
            deduped_df.withColumn(
                "fold", F.pmod(F.xxhash64("text"), F.lit(_LEXICON_FOLDS))
            )
        )
        term_counts = TermCounts.gather(
            examples_df, _LEXICON_FOLDS, max_terms, _TIERS[0]
        )

        def build_extractor(without_fold: int | None = None) -> ToxicityMeasures:
            return ToxicityMeasures(
                lexicons, term_counts.lexicon(_TIERS[0], without_fold)
            )

        features_df = union_all(
            training.with_features(
                examples_df.filter(f"fold = {fold}"), build_extractor(without_fold=fold)
            )
            for fold in range(_LEXICON_FOLDS)
        )
        training_data = training.collect_examples(
            features_df, len(build_extractor().by_name(pa.array([""])))
        )
        return cls(build_extractor(), CalibratedForests.fit(*training_data, settings))

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add `score`, the calibrated toxicity probability, and `predicted`, which is 1 at or above `threshold`.

        Scores depend only on the full text, with null treated as empty. Rows are scored independently without a shuffle,
        so duplicates are preserved and empty input stays empty. Existing columns with either name are overwritten.
        """
        return training.with_scores(docs, self.probabilities, text, threshold)

    def keep_clean(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that `score` predicts as non-toxic, unchanged."""
        return docs.filter(
            training.score_column(docs, self.probabilities, text) < threshold
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.model.probabilities(self.measures(texts))


def _deobfuscate(terms: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Decode leetspeak and collapse elongated letters. Return the terms and a mask of those that were obfuscated."""
    is_obfuscated = pc.match_substring_regex(
        terms, f"{_OBFUSCATION_PATTERN}|{_ELONGATION_PATTERN}"
    )
    obfuscated = to_python_strings(terms.filter(is_obfuscated))
    decoded = pa.array(
        [
            _REPEATED_CHAR.sub(r"\1", term.translate(_LEETSPEAK_TABLE))
            for term in obfuscated
        ],
        pa.string(),
    )
    return pc.replace_with_mask(terms, is_obfuscated, decoded), np.asarray(
        is_obfuscated
    )


def _is_in(terms: pa.Array, entries: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(terms, pa.array(entries, pa.string())))


def _is_near(words: Words, is_target: np.ndarray) -> np.ndarray:
    """Return a mask of the word occurrences within `_NEARBY_WORDS` positions of a target word in the same text."""
    positions = np.flatnonzero(is_target[words.ids])
    mask = np.zeros(len(words.ids), bool)
    first = words.offsets[words.owners[positions]]
    last = words.offsets[words.owners[positions] + 1] - 1
    for distance in range(-_NEARBY_WORDS, _NEARBY_WORDS + 1):
        mask[np.clip(positions + distance, first, last)] = True
    return mask
