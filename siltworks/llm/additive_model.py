"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables: one per binned feature and one per selected feature pair. Cyclic boosting
updates each table with a shallow tree fitted on that table's features only. The trees are discarded, so scoring is one
lookup and one addition per table, and each table can be plotted to interpret the model.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from siltworks.llm.calibration import log_odds, sigmoid
from siltworks.llm.training import FeatureBins, split_gains


@dataclass(frozen=True)
class AdditiveSettings:
    """Hyperparameters. Main effects use up to `bins` bins per feature; the top `pairs` interactions use `pair_bins`."""

    bins: int = 128
    cycles: int = 60
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 30
    tree_depth: int = 2
    learning_rate: float = 0.05
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over one or two features. Each cell spans `step` bins."""

    features: tuple[int, ...]
    step: int
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], num_bins: int, num_cells: int) -> Self:
        return cls(
            features, -(-num_bins // num_cells), np.zeros([num_cells] * len(features))
        )

    def cells(self, binned: np.ndarray) -> np.ndarray:
        """Return each example's index into the flattened table."""
        return np.ravel_multi_index(
            tuple(binned[list(self.features)] // self.step), self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    bins: FeatureBins
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        settings: AdditiveSettings = AdditiveSettings(),
    ) -> Self:
        """Fit the main effects, then the feature pairs with the highest single-tree gain on the residuals."""
        bins = FeatureBins.fit(features, settings.bins)
        intercept = log_odds(labels.sum(), (1 - labels).sum())
        booster = _Booster(
            bins(features), labels, np.full(len(labels), intercept), settings
        )
        feature_ids = range(features.shape[1])
        main_effects = [
            Term.flat((feature_id,), settings.bins, settings.bins)
            for feature_id in feature_ids
        ]
        booster.boost(main_effects, settings.cycles)
        candidates = (
            Term.flat(pair, settings.bins, settings.pair_bins)
            for pair in combinations(feature_ids, 2)
        )
        interactions = sorted(candidates, key=booster.promise, reverse=True)[
            : settings.pairs
        ]
        booster.boost(interactions, settings.pair_cycles)
        return cls(bins, intercept, main_effects + interactions)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions, with one row per term and one column per example."""
        binned = self.bins(features)
        return np.array([term.table.ravel()[term.cells(binned)] for term in self.terms])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(features).sum(axis=0))


@dataclass
class _Booster:
    binned: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    settings: AdditiveSettings

    def boost(self, terms: list[Term], cycles: int) -> None:
        term_cells = [(term, term.cells(self.binned)) for term in terms]
        for term, cells in term_cells * cycles:
            update = self.settings.learning_rate * self._tree(
                *self._histograms(term, cells), self.settings.tree_depth
            )
            term.table[...] += update
            self.margins += update.ravel()[cells]

    def promise(self, term: Term) -> float:
        """Estimate the loss reduction from fitting one tree on the term's features."""
        gradients, hessians = self._histograms(term, term.cells(self.binned))
        return float(
            (
                gradients * self._tree(gradients, hessians, self.settings.tree_depth)
            ).sum()
        )

    def _histograms(self, term: Term, cells: np.ndarray) -> list[np.ndarray]:
        predictions = sigmoid(self.margins)
        derivatives = self.labels - predictions, predictions * (1 - predictions)
        return [
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in derivatives
        ]

    def _tree(
        self, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        """Fit a tree to the histograms and return the leaf value for each cell."""
        if depth:
            gains = [
                self._gains_along(gradients, hessians, axis, depth)
                for axis in range(gradients.ndim)
            ]
            axis = int(np.argmax([axis_gains.max() for axis_gains in gains]))
            if gains[axis].max() > 0:
                splits = (
                    np.split(values, [gains[axis].argmax() + 1], axis)
                    for values in (gradients, hessians)
                )
                return np.concatenate(
                    [self._tree(*child, depth - 1) for child in zip(*splits)], axis
                )
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + self.settings.ridge)
        )

    def _gains_along(
        self, gradients: np.ndarray, hessians: np.ndarray, axis: int, depth: int
    ) -> np.ndarray:
        """Return the split gains along `axis`.

        For a feature pair, the first split also includes each child's best gain on the other axis, because a pure
        interaction shows no gain until the second split.
        """
        ridge = self.settings.ridge
        by_bin = [
            np.moveaxis(values, axis, 0).reshape(values.shape[axis], -1)
            for values in (gradients, hessians)
        ]
        gains = split_gains(*(values.sum(axis=1) for values in by_bin), ridge)
        if gradients.ndim > 1 and depth > 1:
            left = [values.cumsum(axis=0) for values in by_bin]
            right = [values[-1] - values for values in left]
            gains[:-1] += (
                split_gains(*left, ridge).max(axis=1)
                + split_gains(*right, ridge).max(axis=1)
            )[:-1]
        return gains
