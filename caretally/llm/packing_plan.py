"""Plan sequence packing from the histogram of piece lengths alone (Krell et al., 2021).

The planner enumerates all patterns of up to three lengths that fill a sequence exactly, fits their repeat counts by
non-negative least squares, rounds the counts, and packs the remaining pieces by best fit. Time and memory depend on
the sequence capacity, not on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# There are about capacity**2 / 12 three-piece patterns. Above this capacity, patterns are limited to two pieces.
MAX_CAPACITY_FOR_TRIPLES = 8192

_PRICING_PASSES = 60
_DESCENT_STEPS = 150
_TOLERANCE_PIECES = 0.02
# Added to the repeat counts before flooring. Lower offsets leave more pieces for best fit; the smallest plan is used.
_ROUNDING_OFFSETS = (0.5, 0.25, 0.05, -0.5, -0.95)


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences to build per pattern, such that every piece is assigned exactly once.

    ``histogram[n]`` is the number of pieces of length ``n``, and its last index is the capacity.
    """
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    plans = (
        _complete_plan(patterns, np.floor(repeats + offset).astype(np.int64), histogram)
        for offset in _ROUNDING_OFFSETS
    )
    return min(plans, key=Counter.total)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the capacity. A length of 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    patterns = []
    for shortest in np.flatnonzero(
        is_present[: capacity // 3 + 1 if capacity <= MAX_CAPACITY_FOR_TRIPLES else 1]
    ):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        triples = np.column_stack(
            [capacity - shortest - middle, middle, np.full(len(middle), shortest)]
        )
        patterns.append(triples[is_present[triples].all(axis=1)].astype(np.int32))
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each pattern to the histogram by non-negative least squares.

    Only a working set of patterns is optimised at a time. Each pass adds the pattern with the steepest gradient for
    every length and drops patterns whose count fell to zero. This keeps the solution sparse enough to round well.
    """
    repeats = np.zeros(len(patterns))
    tie_breaker = np.random.default_rng(0).uniform(1, 1 + 1e-6, len(patterns))
    for _ in range(_PRICING_PASSES):
        is_active = repeats > 0
        gain = (
            _compute_shortfall(patterns[is_active], repeats[is_active], histogram)[
                patterns
            ].sum(axis=1)
            * tie_breaker
        )
        if not (
            (gain > _TOLERANCE_PIECES) | is_active & (gain < -_TOLERANCE_PIECES)
        ).any():
            break
        for lengths in patterns.T:
            max_gain = np.full(len(histogram), _TOLERANCE_PIECES)
            np.maximum.at(max_gain, lengths, gain)
            is_active |= gain >= max_gain[lengths]
        repeats[is_active] = _run_projected_gradient_descent(
            patterns[is_active], repeats[is_active], histogram
        )
    return repeats


def pack_best_fit(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces by best-fit decreasing, filling sequences with the same pattern in one batch."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, Counter[Pattern]] = {
        capacity: Counter({(): int(histogram.sum())})
    }
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space = min(
                free_space for free_space in by_free_space if free_space >= length
            )
            pattern, n_available = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_available, n_remaining // per_sequence)
            n_remaining -= n_filled * per_sequence
            by_free_space.setdefault(free_space - per_sequence * length, Counter())[
                pattern + (length,) * per_sequence
            ] += n_filled
            if n_filled < n_available:
                by_free_space[free_space][pattern] = n_available - n_filled
            elif not by_free_space[free_space]:
                del by_free_space[free_space]
    return Counter(
        {
            pattern: count
            for group in by_free_space.values()
            for pattern, count in group.items()
            if pattern
        }
    )


def _compute_shortfall(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the number of pieces of each length that the repeated patterns leave unassigned."""
    shortfall = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    shortfall[0] = 0
    return shortfall


def _run_projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. The Gram matrix row sums give a safe step size per pattern."""
    length_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    columns = np.ascontiguousarray(patterns.T, np.int64)
    step_size = 1 / length_counts[columns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_DESCENT_STEPS):
        updated = np.maximum(
            lookahead
            + step_size
            * _compute_shortfall(patterns, lookahead, histogram)[columns].sum(axis=0),
            0,
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Cap the integer repeat counts at the available pieces, longest first, then pack the remainder by best fit."""
    plan: Counter[Pattern] = Counter()
    residual = histogram.copy()
    active_patterns = zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist(), strict=True
    )
    for lengths, target_count in sorted(active_patterns, reverse=True):
        pattern = tuple(length for length in lengths if length)
        if count := min(
            target_count,
            *(int(residual[length]) // pattern.count(length) for length in pattern),
        ):
            plan[pattern] = count
            np.subtract.at(residual, list(pattern), count)
    return plan + pack_best_fit(residual)
