"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from caretally.llm.logistic import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    ridge: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class FlatTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal, vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        tree_idx = np.arange(n_trees)
        sample_idx = np.arange(len(samples))[:, None]
        node_idx = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            node_idx = (
                2 * node_idx
                + 1
                + (
                    samples[sample_idx, self.features[tree_idx, node_idx]]
                    > self.thresholds[tree_idx, node_idx]
                )
            )
        return sigmoid(
            self.prior + self.leaves[tree_idx, node_idx - n_splits].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> FlatTrees:
    """Fit boosted trees with log loss. The model predicts 0.5 for empty input and favors the only class if there is one."""
    n_splits = 2**config.depth - 1
    n_features = samples.shape[1]
    model = FlatTrees(
        np.zeros((config.trees, n_splits), np.int64),
        np.full((config.trees, n_splits), np.inf),
        np.zeros((config.trees, n_splits + 1)),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return model

    bin_edges = np.array(
        [_compute_bin_edges(values, config.bins) for values in samples.T]
    )
    binned = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, samples.T, strict=True)
        ]
    )
    logits = np.full(len(samples), model.prior)
    rng = np.random.default_rng(config.seed)
    for tree_idx in range(config.trees):
        feature_subset = rng.permutation(n_features)[
            : max(round(config.feature_share * n_features), 1)
        ]
        probs = sigmoid(logits)
        binned_subset = binned[feature_subset]
        residual, hessian = labels - probs, probs * (1 - probs)
        node_idx = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(config.depth):
            subset_idx, split_bin = _find_best_splits(
                binned_subset, node_idx, n_nodes, residual, hessian, config
            )
            split_feature = feature_subset[subset_idx]
            model.features[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            model.thresholds[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[split_feature[node_idx], np.arange(len(samples))]
                > split_bin[node_idx]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_idx, values, n_splits + 1)
            for values in (residual, hessian)
        )
        model.leaves[tree_idx] = (
            config.learning_rate * residual_sum / (hessian_sum + config.ridge)
        )
        logits += model.leaves[tree_idx, node_idx]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge: the midpoint of its quantile and the next larger value, or infinity for the last."""
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    unique_values = np.append(np.unique(values), np.inf)
    return (
        quantiles
        + unique_values[np.searchsorted(unique_values, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature index and the left child's last bin."""
    histogram_idx = binned + node_idx * config.bins

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, n_nodes * config.bins).reshape(n_nodes, -1)
            for indices in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = build_cumulative_histograms(residual)
    left_hessian = build_cumulative_histograms(hessian)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    score = left_residual**2 / (left_hessian + config.ridge) + right_residual**2 / (
        right_hessian + config.ridge
    )
    gain = (score - score[..., -1:]).reshape(n_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return split_feature, np.where(gain.max(axis=1) > 1e-9, split_bin, config.bins - 1)
