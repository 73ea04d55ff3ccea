"""Gradient-boosted trees with logistic loss (Friedman 2001), evaluated as plain SQL expressions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from stallkeeper.llm.learning.optimize import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `penalty` is the L2 penalty on leaf values, and `bins` is the maximum bins per feature."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 64


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    below: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts the log odds of label 1 as `base` plus one leaf value from each tree."""

    base: float
    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.full(len(features), self.base),
        )

    def margin_column(self, features_col: str) -> Column:
        """Return a column of log odds computed from the feature vectors in `features_col`."""
        return expr(
            " + ".join(
                _tree_to_sql(tree, features_col) for tree in (self.base, *self.trees)
            )
        )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Fit trees with histogram-based Newton boosting. Falls back to the smoothed base rate unless both labels occur."""
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base_margin, ())
    bin_edges = [_compute_bin_thresholds(values, params.bins) for values in features.T]
    binned = np.column_stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, features.T, strict=True)
        ]
    )

    def build_tree(
        rows: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> Split | float:
        best_split = (
            _find_best_split(binned[rows], gradients[rows], hessians[rows], params)
            if depth
            else None
        )
        if best_split is None:
            return float(
                -params.learning_rate
                * gradients[rows].sum()
                / (hessians[rows].sum() + params.penalty)
            )
        feature, split_bin = best_split
        is_left = binned[rows, feature] <= split_bin
        children = (
            build_tree(child_rows, gradients, hessians, depth - 1)
            for child_rows in (rows[is_left], rows[~is_left])
        )
        return Split(feature, float(bin_edges[feature][split_bin]), *children)

    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(params.trees):
        probs = sigmoid(margins)
        trees.append(
            build_tree(
                np.arange(len(labels)),
                probs - labels,
                probs * (1 - probs),
                params.depth,
            )
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(base_margin, tuple(trees))


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return up to `max_bins - 1` thresholds, each the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return (
        midpoints
        if len(midpoints) < max_bins
        else midpoints[np.linspace(0, len(midpoints) - 1, max_bins - 1).astype(int)]
    )


def _find_best_split(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[int, int] | None:
    """Return (feature, last bin of the left child) for the highest-gain split, or None if no split reduces the loss."""
    num_rows, num_features = binned.shape
    flat_bins = (binned + params.bins * np.arange(num_features)).ravel()

    def cumsum_by_bin(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                flat_bins, values.repeat(num_features), num_features * params.bins
            )
            .reshape(num_features, -1)
            .cumsum(axis=1)
        )

    def score_leaf(grad_sum, hess_sum):
        return grad_sum**2 / (hess_sum + params.penalty)

    left_count = cumsum_by_bin(np.ones(num_rows))
    left_grad = cumsum_by_bin(gradients)
    left_hess = cumsum_by_bin(hessians)
    split_scores = score_leaf(left_grad, left_hess) + score_leaf(
        gradients.sum() - left_grad, hessians.sum() - left_hess
    )
    is_valid = np.minimum(left_count, num_rows - left_count) >= params.min_leaf_rows
    gains = (split_scores - score_leaf(gradients.sum(), hessians.sum())) * is_valid
    return divmod(int(gains.argmax()), params.bins) if gains.max() > 1e-9 else None


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_left,
        _predict_tree(tree.below, features),
        _predict_tree(tree.above, features),
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.below, features_col)
    right_sql = _tree_to_sql(tree.above, features_col)
    return f"IF({features_col}[{tree.feature}] <= {tree.threshold!r}D, {left_sql}, {right_sql})"
