"""Gradient-boosted trees and isotonic calibration, fitted on a bounded, dense feature matrix."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 32


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _cut_points(values: np.ndarray) -> np.ndarray:
    """Return ``_BINS`` thresholds between a feature's distinct values; the last is infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    cuts = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.pad(cuts, (0, _BINS - len(cuts)), constant_values=np.inf)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count, tree depth, learning rate and L2 penalty on leaf values."""

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.2
    penalty: float = 2.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node n has children 2n and 2n + 1, and the root is node 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def fit(
        cls,
        bins: np.ndarray,
        cuts: np.ndarray,
        derivatives: np.ndarray,
        config: BoostingConfig,
    ) -> Self:
        """Grow a tree level by level from gradient and Hessian histograms."""

        def gain(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + config.penalty)

        num_leaves = 2**config.depth
        rows = np.arange(bins.shape[1])
        features, split_bins = np.zeros((2, num_leaves), int)
        node = np.ones(len(rows), int)
        for width in 2 ** np.arange(config.depth):
            bin_ids = (node - width) * _BINS + bins
            histograms = [
                [np.bincount(ids, deriv, width * _BINS) for ids in bin_ids]
                for deriv in derivatives
            ]
            left = np.reshape(histograms, (2, len(bins), width, _BINS)).cumsum(axis=3)
            gains = (gain(left) + gain(left[..., -1:] - left)).transpose(1, 0, 2)
            best_splits = np.divmod(gains.reshape(width, -1).argmax(axis=1), _BINS)
            features[width : 2 * width], split_bins[width : 2 * width] = best_splits
            node = 2 * node + (bins[features[node], rows] > split_bins[node])
        grad, hess = (
            np.bincount(node - num_leaves, deriv, num_leaves) for deriv in derivatives
        )
        leaf_values = -config.learning_rate * grad / (hess + config.penalty)
        return cls(features, cuts[features, split_bins], leaf_values)

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted leaf value for each row."""
        num_leaves = len(self.leaf_values)
        rows = np.arange(len(features))
        node = np.ones(len(rows), int)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                features[rows, self.features[node]] > self.thresholds[node]
            )
        return self.leaf_values[node - num_leaves]


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble trained by Newton boosting on logistic loss (Chen and Guestrin, KDD 2016)."""

    prior: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> Self:
        """Fit the ensemble on one feature row and one binary (0 or 1) label per example."""
        cuts = np.array([_cut_points(column) for column in features.T])
        bins = np.array(
            [np.searchsorted(*feature) for feature in zip(cuts, features.T)]
        )
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(config.trees):
            probabilities = _sigmoid(margins)
            derivatives = np.array(
                [probabilities - labels, probabilities * (1 - probabilities)]
            )
            trees.append(Tree.fit(bins, cuts, derivatives, config))
            margins += trees[-1].values(features)
        return cls(prior, trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        base_margins = np.full(len(features), self.prior)
        return sum((tree.values(features) for tree in self.trees), base_margins)


@dataclass(frozen=True)
class Calibration:
    """Non-decreasing mapping from margins to positive-class probabilities."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit isotonic regression by pooling adjacent violators; an empty fit always predicts 0."""
        distinct, group = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            distinct, np.bincount(group, labels), np.bincount(group)
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((low, high, positives, count))
        points = {
            margin: positives / count
            for *ends, positives, count in pools
            for margin in ends
        }
        return cls(
            np.array(list(points) or [0.0]), np.array(list(points.values()) or [0.0])
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)
