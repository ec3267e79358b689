"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in level order, so the children of node i are 2i + 1 and 2i + 2.
Traversal is vectorised across all rows and trees, with one array operation per level.
"""

from dataclasses import dataclass

import numpy as np

from peerfence.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `ridge` is the L2 leaf penalty; a split's gain must exceed `min_gain`."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    ridge: float = 2.0
    min_gain: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Tree ensemble with one array row per tree. Samples go right if feature > threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway from each quantile to the next value; the last is infinite."""
    edges = np.full(n_bins, np.inf)
    if len(values):
        sorted_values = np.append(np.sort(values), np.inf)
        quantiles = np.unique(
            sorted_values[np.arange(1, n_bins) * len(values) // n_bins]
        )
        next_values = sorted_values[sorted_values.searchsorted(quantiles, "right")]
        edges[: len(quantiles)] = (quantiles + next_values) / 2
    return edges


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left bin. Unsplit nodes route all samples left."""
    n_bins = params.n_bins
    cells = nodes * n_bins + bins
    histograms = [
        [np.bincount(cell, d, n_nodes * n_bins) for cell in cells] for d in derivatives
    ]
    left = np.reshape(histograms, (2, len(bins), n_nodes, n_bins)).cumsum(axis=-1)
    parent = left[..., -1:]
    left_score, right_score, parent_score = (
        gradient**2 / (hessian + params.ridge)
        for gradient, hessian in (left, parent - left, parent)
    )
    gains = (
        (left_score + right_score - parent_score)
        .transpose(1, 0, 2)
        .reshape(n_nodes, -1)
    )
    feature, last_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > params.min_gain, last_bin, n_bins - 1)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Minimise the weighted logistic loss by Newton boosting, growing each tree level by level."""
    weights = weights * len(weights) / max(weights.sum(), 1e-12)
    edges = np.array([_bin_edges(column, params.n_bins) for column in samples.T])
    bins = np.array(
        [upper.searchsorted(column) for upper, column in zip(edges, samples.T)]
    )
    n_leaves = 2**params.depth
    forest = Forest(
        features=np.zeros((params.n_trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((params.n_trees, n_leaves - 1)),
        leaves=np.zeros((params.n_trees, n_leaves)),
        base=float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1))),
    )
    logits = np.full(len(samples), forest.base)
    sample_indices = np.arange(len(samples))
    for tree in range(params.n_trees):
        probs = sigmoid(logits)
        derivatives = weights * (probs - labels), weights * probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, last_bin = _best_splits(bins, nodes, n_nodes, derivatives, params)
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, last_bin]
            nodes = 2 * nodes + (bins[feature[nodes], sample_indices] > last_bin[nodes])
        gradient, hessian = (np.bincount(nodes, d, n_leaves) for d in derivatives)
        forest.leaves[tree] = (
            -params.learning_rate * gradient / (hessian + params.ridge)
        )
        logits += forest.leaves[tree, nodes]
    return forest
