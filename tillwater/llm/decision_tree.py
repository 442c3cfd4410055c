"""A small binary decision tree, trained greedily using Gini impurity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Internal node that routes rows to ``low`` if ``feature`` <= ``threshold``, else ``high``."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


type Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree to rows of ``features`` with boolean ``labels``. Tied leaves predict True."""
    split = _find_best_split(features, labels, min_leaf) if max_depth else None
    if split is None:
        return bool(2 * labels.sum() >= len(labels))
    low_mask = features[:, split[0]] <= split[1]
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (low_mask, ~low_mask)
    )
    return low if low == high else Split(*split, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict a boolean label for each row of ``features``."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    predictions = np.empty(len(features), bool)
    low_mask = features[:, tree.feature] <= tree.threshold
    predictions[low_mask] = predict(tree.low, features[low_mask])
    predictions[~low_mask] = predict(tree.high, features[~low_mask])
    return predictions


def format_tree(tree: Tree, feature_names: Sequence[str], indent: str = "") -> str:
    """Format the tree as indented if/else rules using ``feature_names``."""
    if not isinstance(tree, Split):
        return f"{indent}{'yes' if tree else 'no'}\n"
    low, high = (
        format_tree(child, feature_names, f"{indent}  ")
        for child in (tree.low, tree.high)
    )
    return f"{indent}if {feature_names[tree.feature]} <= {tree.threshold:g}:\n{low}{indent}else:\n{high}"


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize impurity, or None if no split reduces it."""
    n_rows, positives = len(labels), labels.sum()
    if n_rows < 2 * min_leaf or positives in (0, n_rows):
        return None
    best_split = None
    min_impurity = _impurity(positives, n_rows) - 1e-9
    low_sizes = np.arange(1, n_rows)
    for feature, column in enumerate(features.T):
        order = np.argsort(column, kind="stable")
        values = column[order]
        low_positives = np.cumsum(labels[order])[:-1]
        is_valid = (values[:-1] < values[1:]) & (
            np.minimum(low_sizes, n_rows - low_sizes) >= min_leaf
        )
        impurity = _impurity(low_positives, low_sizes) + _impurity(
            positives - low_positives, n_rows - low_sizes
        )
        index = np.argmin(np.where(is_valid, impurity, np.inf))
        if is_valid[index] and impurity[index] < min_impurity:
            best_split = (feature, float(values[index : index + 2].mean()))
            min_impurity = impurity[index]
    return best_split


def _impurity(positives: np.ndarray, size: np.ndarray) -> np.ndarray:
    return positives * (size - positives) / size
