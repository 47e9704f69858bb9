"""A small character-level CNN that classifies a candidate string using its surrounding context.

Character embeddings pass through a convolution and ReLU. The feature maps are pooled separately over the left
context, the candidate and the right context, and a head with one hidden layer produces the logit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from caretally.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]
CandidateContext = tuple[str, str, str]

BEFORE, INSIDE, AFTER = 28, 40, 8

_PADDING, _NON_ASCII, _SYMBOLS = 128, 129, 130
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24
_CONV_POSITIONS = BEFORE + INSIDE + AFTER - _KERNEL + 1
_REGION_BOUNDARIES = (BEFORE - _KERNEL // 2, BEFORE + INSIDE - _KERNEL // 2)
_POOLING_REGIONS = (
    slice(0, _REGION_BOUNDARIES[0]),
    slice(*_REGION_BOUNDARIES),
    slice(_REGION_BOUNDARIES[1], _CONV_POSITIONS),
)
_TRAIN_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 512


def encode(candidates: Sequence[CandidateContext]) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``(before, candidate, after)`` triples as windows of token IDs, with the candidate index of each window.

    Long candidates span multiple windows. Candidate characters use a separate ID range from context characters.
    """
    pad_char = chr(_PADDING)
    windows = []
    candidate_indices = []
    for candidate_idx, (before, value, after) in enumerate(candidates):
        last_start = max(len(value) - INSIDE, 0)
        for start in [*range(0, last_start, INSIDE), last_start]:
            chunk = value[start : start + INSIDE].ljust(INSIDE, pad_char)
            windows.append(
                before[-BEFORE:].rjust(BEFORE, pad_char)
                + chunk
                + after[:AFTER].ljust(AFTER, pad_char)
            )
            candidate_indices.append(candidate_idx)
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4").reshape(
        -1, BEFORE + INSIDE + AFTER
    )
    token_ids = np.minimum(code_points, _NON_ASCII).astype(np.int16)
    token_ids[:, BEFORE : BEFORE + INSIDE] += _SYMBOLS
    return token_ids, np.array(candidate_indices, np.int64)


def predict_log_odds(
    weights: Weights, candidates: Sequence[CandidateContext]
) -> np.ndarray:
    """Return the logit for each candidate, taking the maximum over the windows of a long candidate."""
    token_ids, candidate_indices = encode(candidates)
    max_logits = np.full(len(candidates), -np.inf)
    for start in range(0, len(token_ids), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        np.maximum.at(
            max_logits,
            candidate_indices[batch_slice],
            forward(weights, token_ids[batch_slice])[0],
        )
    return max_logits


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights, scaled by each layer's fan-in."""
    layer_shapes = {
        "filters": (_KERNEL * _EMBEDDING, _FILTERS),
        "hidden": (4 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    weights = {"embedding": rng.normal(0, 0.3, (2 * _SYMBOLS, _EMBEDDING))}
    for name, shape in layer_shapes.items():
        weights |= {
            name: rng.normal(0, shape[0] ** -0.5, shape),
            f"{name}_bias": np.zeros(shape[1]),
        }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(
    candidates: Sequence[CandidateContext],
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> Weights:
    """Minimize log loss with Adam over ``steps`` random mini-batches, using linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    token_ids, candidate_indices = encode(candidates)
    first_moment, second_moment = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(token_ids), size=_TRAIN_BATCH_SIZE)
        step_size = (
            0.015 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, token_ids[batch_idx], labels[candidate_indices[batch_idx]]
        ).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def forward(
    weights: Weights, token_ids: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Run the forward pass, returning the logit for each row and the intermediate activations."""
    windows = sliding_window_view(token_ids, _KERNEL, axis=1)
    patches = (
        weights["embedding"].take(windows, axis=0).reshape(-1, _KERNEL * _EMBEDDING)
    )
    feature_maps = np.maximum(
        patches @ weights["filters"] + weights["filters_bias"], 0
    ).reshape(-1, _CONV_POSITIONS, _FILTERS)
    pooled = np.hstack(
        [
            *(feature_maps[:, region].max(axis=1) for region in _POOLING_REGIONS),
            feature_maps[:, _POOLING_REGIONS[1]].mean(axis=1),
        ]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return (hidden @ weights["output"] + weights["output_bias"]).ravel(), (
        patches,
        feature_maps,
        pooled,
        hidden,
    )


def compute_gradients(
    weights: Weights, token_ids: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss with respect to each weight by backpropagation."""
    logits, (patches, feature_maps, pooled, hidden) = forward(weights, token_ids)
    grad_output = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)[
        :, None
    ]
    grad_hidden = grad_output @ weights["output"].T * (hidden > 0)
    *grad_max_pools, grad_mean_pool = np.hsplit(grad_hidden @ weights["hidden"].T, 4)
    grad_maps = np.zeros_like(feature_maps)
    for region, grad in zip(_POOLING_REGIONS, grad_max_pools, strict=True):
        np.put_along_axis(
            grad_maps[:, region],
            feature_maps[:, region].argmax(axis=1)[:, None],
            grad[:, None],
            axis=1,
        )
    grad_maps[:, _POOLING_REGIONS[1]] += grad_mean_pool[:, None] / INSIDE
    grad_maps = (grad_maps * (feature_maps > 0)).reshape(-1, _FILTERS)

    grad_patches = (weights["filters"] @ grad_maps.T).reshape(
        _KERNEL, _EMBEDDING, -1, _CONV_POSITIONS
    )
    grad_chars = np.zeros((_EMBEDDING, *token_ids.shape), feature_maps.dtype)
    for offset, grad in enumerate(grad_patches):
        grad_chars[..., offset : offset + _CONV_POSITIONS] += grad
    grad_embedding = [
        np.bincount(token_ids.ravel(), grad.ravel(), 2 * _SYMBOLS)
        for grad in grad_chars
    ]

    grads = {"embedding": np.column_stack(grad_embedding)}
    layers = {
        "filters": (patches, grad_maps),
        "hidden": (pooled, grad_hidden),
        "output": (hidden, grad_output),
    }
    for name, (inputs, grad) in layers.items():
        grads |= {name: inputs.T @ grad, f"{name}_bias": grad.sum(axis=0)}
    return grads
