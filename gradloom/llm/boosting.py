"""Gradient-boosted trees with logistic loss (Friedman, 2001), trained on a bounded sample and scored in SQL."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Features are small counts; larger values are clipped into the last bin.
_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that routes rows with ``feature <= limit`` to ``low``. Each child is a split or a leaf value."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts ``sigmoid(slope * margin + shift)``, where the margin sums all tree outputs."""

    trees: list[Split | float]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        max_depth: int,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Train the ensemble, fitting each tree as a Newton step on the residuals of the previous trees."""
        bins = np.clip(features, 0, _NUM_BINS - 1) + _NUM_BINS * np.arange(
            features.shape[1]
        )
        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probabilities = _logistic(margins)
            trees.append(
                _grow(
                    bins,
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _values(trees[-1], features)
        return cls(trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with Platt scaling (Platt, 1999) fitted on held-out rows, regularized to slope 1, shift 0."""
        design = np.column_stack([self._margins(features), np.ones(len(labels))])
        prior = np.array([1.0, 0.0])
        coef = prior.copy()
        # An upper bound on the Hessian guarantees that every step reduces the loss, even on separable data.
        inverse_bound = np.linalg.inv(
            design.T @ design / 4 + _L2_REGULARIZATION * np.eye(2)
        )
        for _ in range(500):
            coef += inverse_bound @ (
                design.T @ (labels - _logistic(design @ coef))
                - _L2_REGULARIZATION * (coef - prior)
            )
        return BoostedTrees(self.trees, *coef.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self._margins(features) + self.shift)

    def sql(self, features_col: str) -> str:
        """Return a SQL expression for the predicted probability, given the array column ``features_col``."""
        tree_exprs = ", ".join(_sql(tree, features_col) for tree in self.trees)
        margin = f"aggregate(array({tree_exprs}), 0D, (total, term) -> total + term)"
        return f"1 / (1 + exp(-({self.slope}D * {margin} + {self.shift}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_values(tree, features) for tree in self.trees)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    """Build a tree recursively, choosing the highest-gain split from the residual and Hessian histograms."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    n_features = bins.shape[1]
    if max_depth:
        left_residual, left_hessian = (
            np.bincount(
                bins.ravel(), np.repeat(weights, n_features), n_features * _NUM_BINS
            )
            .reshape(n_features, -1)
            .cumsum(axis=1)
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _L2_REGULARIZATION
        )
        best_bin = int(gains.argmax())
        if (
            gains.flat[best_bin] - residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
            > _MIN_SPLIT_GAIN
        ):
            is_left = bins[:, best_bin // _NUM_BINS] <= best_bin
            children = (
                _grow(
                    bins[mask],
                    residuals[mask],
                    hessians[mask],
                    max_depth - 1,
                    learning_rate,
                )
                for mask in (is_left, ~is_left)
            )
            return Split(*divmod(best_bin, _NUM_BINS), *children)
    return float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))


def _values(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _values(tree.low, features),
        _values(tree.high, features),
    )


def _sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    return f"IF({features_col}[{tree.feature}] <= {tree.limit}, {_sql(tree.low, features_col)}, {_sql(tree.high, features_col)})"
