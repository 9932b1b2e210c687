"""Shared text classifier utilities for example sampling, feature binning and DataFrame scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import column
from siltworks.llm.batches import Arrays, lists_to_matrix, map_texts, matrix_to_lists

# Maps an array of texts to one vector or scalar per text.
TextFunction = Callable[[pa.Array], np.ndarray]


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(column(key).cast("string")) % n_folds).eqNullSafe(fold)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return `id`, `text` and `label` for at most `max_examples` ids, sampled by hash without shuffling the texts.

    Labels other than 0 and 1 are ignored, and an id with both gets 1. Duplicate ids in `docs` produce multiple rows.
    """
    valid_labels_df = labels.select(
        column(key).alias("id"), column(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    texts_df = docs.select(column(key).alias("id"), column(text).alias("text"))
    matched_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df, "id", "semi")
    )
    return texts_df.join(
        F.broadcast(
            matched_labels_df.orderBy(F.xxhash64("id"), "id").limit(max_examples)
        ),
        "id",
    )


def with_features(examples_df: DataFrame, extractor: TextFunction) -> DataFrame:
    """Replace the `text` column with a `features` column computed by `extractor`."""
    broadcast_extractor = examples_df.sparkSession.sparkContext.broadcast(extractor)

    def extract_features(arrays: Arrays) -> Arrays:
        return (matrix_to_lists(broadcast_extractor.value(texts)) for texts in arrays)

    features = map_texts(
        examples_df.sparkSession, "text", extract_features, "array<double>"
    )
    return examples_df.withColumn("features", features).drop("text")


def collect_examples(
    features_df: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sampled features and labels, deduplicated and sorted by id so that training is reproducible."""
    examples = (
        features_df.groupBy("id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    return lists_to_matrix(examples["features"].combine_chunks(), n_features), examples[
        "label"
    ].to_numpy().astype(float)


def score_column(docs: DataFrame, predict_proba: TextFunction, text: str) -> Column:
    """Return a column that scores the text. The model is broadcast; its size depends on its settings, not the data."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(predict_proba)

    def score_batches(arrays: Arrays) -> Arrays:
        return (pa.array(broadcast_model.value(texts)) for texts in arrays)

    return map_texts(docs.sparkSession, text, score_batches, "double")


def with_scores(
    docs: DataFrame, predict_proba: TextFunction, text: str, threshold: float
) -> DataFrame:
    """Add `score` and `predicted` columns. `predicted` is 1 if the score is at least `threshold`, otherwise 0."""
    scored_df = docs.withColumn("score", score_column(docs, predict_proba, text))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return counts as a fraction of their totals, treating 0 / 0 as 0."""
    return counts / np.maximum(totals, 1)


@dataclass(frozen=True)
class FeatureBins:
    """Bin edges that discretize each feature into at most `count` bins."""

    cuts: list[np.ndarray]
    count: int

    @classmethod
    def fit(cls, features: np.ndarray, max_bins: int) -> Self:
        """Compute bin edges: half at quantiles, and half evenly spaced to cover gaps between the classes."""
        fractions = np.arange(1, max_bins // 2) / (max_bins // 2)
        edges = []
        for values in features.T:
            if len(distinct := np.unique(values)) < 2:
                edges.append(np.zeros(0))
                continue
            candidates = np.concatenate(
                [
                    np.quantile(values, fractions),
                    distinct[0] + np.ptp(distinct) * fractions,
                ]
            )
            upper_indices = np.unique(
                np.searchsorted(distinct, candidates, "right").clip(
                    1, len(distinct) - 1
                )
            )
            edges.append((distinct[upper_indices - 1] + distinct[upper_indices]) / 2)
        return cls(edges, max_bins)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_features, n_examples)."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.cuts, features.T)
            ]
        )


def split_gains(
    gradients: np.ndarray, hessians: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the second-order loss reduction from splitting a histogram after each bin along its last axis."""
    left_grad = gradients.cumsum(axis=-1)
    left_hess = hessians.cumsum(axis=-1)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    split_score = left_grad**2 / (left_hess + ridge) + (
        total_grad - left_grad
    ) ** 2 / (total_hess - left_hess + ridge)
    return split_score - total_grad**2 / (total_hess + ridge)
