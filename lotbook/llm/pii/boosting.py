"""Gradient-boosted trees, trained on a small table of integer features and compiled to SQL."""

from typing import NamedTuple

import numpy as np

from lotbook.llm.calibration import sigmoid

_LEARNING_RATE = 0.4
_LEAF_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Greedily grow a tree to minimize the second-order approximation of the loss."""

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _LEAF_PENALTY)

    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_score = leaf_score(grad_sum, hess_sum) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        left_grad, left_hess = (
            np.bincount(bins, weights).cumsum() for weights in (gradients, hessians)
        )
        right_grad = grad_sum - left_grad
        right_hess = hess_sum - left_hess
        scores = leaf_score(left_grad, left_hess) + leaf_score(right_grad, right_hess)
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (feature, int(values[scores.argmax()]))
    if best_split is None:
        return float(-_LEARNING_RATE * grad_sum / (hess_sum + _LEAF_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    masks = (is_left, ~is_left)
    return Split(
        *best_split,
        *(_grow_tree(features[m], gradients[m], hessians[m], depth - 1) for m in masks),
    )


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's predicted log-odds for each row."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> list[Tree]:
    """Fit ``count`` gradient-boosted trees using logistic loss."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(log_odds)
        trees.append(_grow_tree(features, probs - labels, probs * (1 - probs), depth))
        log_odds += _predict_tree(trees[-1], features)
    return trees


def build_margin_sql(trees: list[Tree], features_sql: str) -> str:
    """Build SQL that computes ``margins`` for the feature array ``features_sql``."""

    def compile_tree(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"{features_sql}[{tree.feature}] <= {tree.at_most}"
        return f"IF({condition}, {compile_tree(tree.low)}, {compile_tree(tree.high)})"

    return f"aggregate(array({', '.join(map(compile_tree, trees))}), 0D, (total, leaf) -> total + leaf)"
