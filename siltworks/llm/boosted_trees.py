"""Gradient-boosted decision trees on binned features, with isotonic calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from siltworks.llm.calibration import IsotonicCurve, log_odds, sigmoid
from siltworks.llm.training import FeatureBins, split_gains


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for `folds` forests of `trees` trees. Each tree samples a `feature_share` of the features."""

    folds: int = 3
    trees: int = 60
    depth: int = 3
    bins: int = 64
    feature_share: float = 0.5
    learning_rate: float = 0.2
    ridge: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Tree:
    """A decision tree stored by level. Node `n` routes right if `features[level][n]` has a bin > `cuts[level][n]`."""

    features: list[np.ndarray]
    cuts: list[np.ndarray]
    leaves: np.ndarray

    def __call__(self, binned: np.ndarray) -> np.ndarray:
        nodes = np.zeros(binned.shape[1], np.int64)
        for features, thresholds in zip(self.features, self.cuts):
            nodes = _route_to_children(binned, nodes, features, thresholds)
        return self.leaves[nodes]


@dataclass(frozen=True)
class CalibratedForests:
    """One boosted forest per cross-validation fold, with a calibration curve fitted on the out-of-fold scores."""

    bins: FeatureBins
    forests: list[list[Tree]]
    curve: IsotonicCurve

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> Self:
        bins = FeatureBins.fit(features, settings.bins)
        rng = np.random.default_rng(settings.seed)
        binned = bins(features)
        prior = log_odds(labels.sum(), (1 - labels).sum())
        # Stratify: assigning folds round-robin in label order spreads a rare class evenly across them.
        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % settings.folds
        forests = []
        out_of_fold_scores = np.zeros(len(labels))
        for held_out in (fold_ids == fold for fold in range(settings.folds)):
            forests.append(
                _grow_forest(
                    binned[:, ~held_out], labels[~held_out], prior, settings, rng
                )
            )
            out_of_fold_scores[held_out] = _score_forest(
                forests[-1], binned[:, held_out]
            )
        return cls(bins, forests, IsotonicCurve.fit(out_of_fold_scores, labels))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        binned = self.bins(features)
        return self.curve(
            np.mean([_score_forest(forest, binned) for forest in self.forests], axis=0)
        )


def _score_forest(forest: list[Tree], binned: np.ndarray) -> np.ndarray:
    return sum(tree(binned) for tree in forest)


def _grow_forest(
    binned: np.ndarray,
    labels: np.ndarray,
    prior: float,
    settings: BoostingSettings,
    rng: np.random.Generator,
) -> list[Tree]:
    forest, margins = [], np.full(len(labels), prior)
    for _ in range(settings.trees):
        feature_ids = rng.permutation(len(binned))[
            : max(round(settings.feature_share * len(binned)), 1)
        ]
        predictions = sigmoid(margins)
        forest.append(
            _grow_tree(
                binned,
                feature_ids,
                labels - predictions,
                predictions * (1 - predictions),
                settings,
            )
        )
        margins += forest[-1](binned)
    return forest


def _grow_tree(
    binned: np.ndarray,
    feature_ids: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> Tree:
    """Grow a tree level-wise. A node with no positive gain splits after its last bin, so all its examples go left."""
    nodes, features, thresholds = np.zeros(len(gradients), np.int64), [], []
    for num_nodes in (2**level for level in range(settings.depth)):
        gains = []
        for cells in nodes * settings.bins + binned[feature_ids]:
            histograms = (
                np.bincount(cells, values, num_nodes * settings.bins)
                for values in (gradients, hessians)
            )
            gains.append(
                split_gains(
                    *(values.reshape(num_nodes, -1) for values in histograms),
                    settings.ridge
                )
            )
        best_indices, best_thresholds = np.divmod(
            np.hstack(gains).argmax(axis=1), settings.bins
        )
        features.append(feature_ids[best_indices])
        thresholds.append(best_thresholds)
        nodes = _route_to_children(binned, nodes, features[-1], thresholds[-1])
    gradient_sums, hessian_sums = (
        np.bincount(nodes, values, 2**settings.depth)
        for values in (gradients, hessians)
    )
    return Tree(
        features,
        thresholds,
        settings.learning_rate * gradient_sums / (hessian_sums + settings.ridge),
    )


def _route_to_children(
    binned: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        binned[features[nodes], np.arange(len(nodes))] > thresholds[nodes]
    )
