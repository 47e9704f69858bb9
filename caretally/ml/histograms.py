"""Per-task NumPy routines on blocks of binned rows, used by :mod:`caretally.ml.ensembles` for training and scoring.

A tree is an array of ``NODE_DTYPE``. The root is node 1, and a row goes from node ``i`` to ``2i + 1`` if its bin for
``feature`` is in ``[low, low + span)``, otherwise to ``2i``. An unsplit node sends all rows left.

A histogram has one row per node and one column per bin of each feature. Its cells are complex numbers, so a single
addition updates both the weight (the real part) and the weighted sum of labels (the imaginary part).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np

from caretally.functions.custom import register_pickle_by_value

register_pickle_by_value(__name__)

# Bin indices (one row per feature), labels, and the row hashes used to derive bootstrap weights.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]
# A sparse histogram: a bitmask of the non-empty cells, and their values.
PackedHistogram = tuple[np.ndarray, np.ndarray]

NODE_DTYPE = np.dtype(
    [("feature", "<i8"), ("low", "<i4"), ("span", "<i4"), ("value", "<f8")]
)

_DRAW_BITS = 16
# Near the root, evaluating every node's split condition on all rows is cheaper than looking up each row's condition.
_NARROW_LEVELS = 4
_JOINT_CELLS = 16_384


def to_bins(
    columns: Sequence[np.ndarray],
    bin_edges: Sequence[Sequence[float]],
    bin_counts: Sequence[int],
) -> np.ndarray:
    """Return bin indices for the numeric columns (one per ``bin_edges`` entry) and the category indices after them."""
    numeric_bins = [
        np.searchsorted(edges, column)
        for edges, column in zip(bin_edges, columns, strict=False)
    ]
    return np.array([*numeric_bins, *columns[len(bin_edges) :]]).astype(
        np.min_scalar_type(max(bin_counts))
    )


def route_to_nodes(tree: np.ndarray, bins: np.ndarray, level: int) -> np.ndarray:
    """Return the index of the node that each row reaches after ``level`` splits."""
    num_rows = bins.shape[1]
    upper_nodes = tree[: 1 << level]
    # Bins are unsigned, so for a bin below ``low`` the subtraction wraps around and fails the span check.
    features = upper_nodes["feature"]
    low = upper_nodes["low"].astype(bins.dtype)
    span = upper_nodes["span"].astype(bins.dtype)
    nodes = np.ones(num_rows, np.uint8)
    for current_level in range(min(level, _NARROW_LEVELS)):
        goes_right = np.zeros(num_rows, bool)
        for node in range(1 << current_level, 2 << current_level):
            goes_right |= (nodes == node) & (
                bins[features[node]] - low[node] < span[node]
            )
        nodes += nodes + goes_right.view(np.uint8)
    nodes = nodes.astype(np.intp)
    row_indices = np.arange(num_rows)
    feature_offsets = features * num_rows
    for _ in range(_NARROW_LEVELS, level):
        goes_right = bins.take(feature_offsets[nodes] + row_indices) - low.take(
            nodes
        ) < span.take(nodes)
        nodes += nodes
        nodes += goes_right
    return nodes


def predict(trees: Iterable[np.ndarray], bins: np.ndarray, depth: int) -> np.ndarray:
    """Return the sum of the trees' leaf values for each row."""
    return sum(
        (tree["value"][route_to_nodes(tree, bins, depth)] for tree in trees),
        np.zeros(bins.shape[1]),
    )


def build_histogram(
    blocks: Iterable[Block],
    tree: np.ndarray,
    level: int,
    bin_counts: Sequence[int],
    salt: int | None,
) -> PackedHistogram:
    """Build the histogram for one tree level. An odd ``salt`` seeds the bootstrap sample; None uses all rows."""
    groups = _feature_groups(bin_counts, _JOINT_CELLS >> level)
    poisson_table = _poisson_lookup_table() if salt else None
    joint_histograms = [
        np.zeros([*(bin_counts[feature] for feature in group), 1 << level], complex)
        for group in groups
    ]
    for bins, labels, hashes in blocks:
        weights = 1
        if salt:
            weights = poisson_table.take(
                (hashes * np.uint64(salt) >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
            )
            sampled_indices = np.flatnonzero(weights > 0)
            bins, weights = bins.take(sampled_indices, axis=1), weights.take(
                sampled_indices
            )
            labels = labels[sampled_indices] * weights
        row_stats = np.empty(len(labels), complex)
        row_stats.real, row_stats.imag = weights, labels
        nodes = (route_to_nodes(tree, bins, level) - (1 << level)).astype(np.uint32)
        for group, histogram in zip(groups, joint_histograms, strict=True):
            strides = np.array(histogram.strides, np.uint32) // histogram.itemsize
            offsets = (
                bins[feature].astype(np.uint32) * stride
                for feature, stride in zip(group, strides, strict=False)
            )
            np.add.at(
                histogram.reshape(-1), sum(offsets, nodes).astype(np.intp), row_stats
            )
    marginals = [
        histogram.sum(
            axis=tuple(
                other_axis
                for other_axis in range(histogram.ndim - 1)
                if other_axis != axis
            )
        )
        for histogram in joint_histograms
        for axis in range(histogram.ndim - 1)
    ]
    cells = np.concatenate(marginals).T.ravel()
    non_empty = cells.real > 0
    return np.packbits(non_empty), cells[non_empty]


def split_level(
    tree: np.ndarray,
    histograms: Iterable[PackedHistogram],
    level: int,
    bin_counts: Sequence[int],
    num_numeric: int,
) -> np.ndarray:
    """Merge the histograms and return a copy of the tree with each node at ``level`` split to minimise squared error.

    The first ``num_numeric`` features use threshold splits. The others use one-vs-rest splits, as if one-hot encoded.
    """
    cells = np.zeros(sum(bin_counts) << level, complex)
    for bitmask, values in histograms:
        cells[np.flatnonzero(np.unpackbits(bitmask).view(bool))] += values
    right = cells.reshape(1 << level, -1)
    feature_ends = np.cumsum(bin_counts)
    node_totals = right[:, : bin_counts[0]].sum(axis=1, keepdims=True)
    for feature_cells in np.split(right, feature_ends, axis=1)[:num_numeric]:
        feature_cells[:] = node_totals - feature_cells.cumsum(axis=1) + feature_cells
    left = node_totals - right
    gains = (
        left.real
        * right.real
        * (_mean_from_histogram(left) - _mean_from_histogram(right)) ** 2
    )

    best_splits = gains.argmax(axis=1)
    new_tree = tree.copy()
    best_cells = (np.arange(1 << level), best_splits)
    nodes = np.arange(1 << level, 2 << level)
    features = np.searchsorted(feature_ends, best_splits, "right")
    is_split = gains[best_cells] > 0
    num_bins = np.array(bin_counts)[features]
    low = best_splits - feature_ends[features] + num_bins
    new_tree["feature"][nodes], new_tree["low"][nodes] = features, low
    new_tree["span"][nodes] = (
        np.where(features < num_numeric, num_bins - low, 1) * is_split
    )
    new_tree["value"][2 * nodes] = _mean_from_histogram(
        np.where(is_split, left[best_cells], node_totals[:, 0])
    )
    new_tree["value"][2 * nodes + 1] = _mean_from_histogram(right[best_cells])
    return new_tree


def _feature_groups(bin_counts: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group consecutive features with few bins so that one update to a joint histogram covers the whole group."""
    groups: list[list[int]] = []
    for feature, num_bins in enumerate(bin_counts):
        if (
            not groups
            or num_bins * math.prod(bin_counts[member] for member in groups[-1])
            > max_cells
            or len(groups[-1]) > 7
        ):
            groups.append([])
        groups[-1].append(feature)
    return groups


def _mean_from_histogram(cells: np.ndarray) -> np.ndarray:
    return cells.imag / np.maximum(cells.real, 1)


def _poisson_lookup_table() -> np.ndarray:
    """Build a lookup table that maps a uniform random integer to a Poisson(1) bootstrap weight."""
    cdf = np.cumsum([0, *(math.exp(-1) / math.factorial(k) for k in range(12))])
    return np.repeat(
        np.arange(12, dtype=np.uint8), np.diff(np.rint(cdf * 2**_DRAW_BITS)).astype(int)
    )
