"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, when, xxhash64

SEED = 42
TEST_FRACTION = 0.2


def is_test_row(
    key_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return whether a row belongs to the test set.

    Assignment is based on a hash of the row's key. ``randomSplit`` depends on partitioning, so a changed
    file layout or a retried task can move rows between the training and test sets.
    """
    normalised_hash = xxhash64(lit(seed), key_col) / 2.0**64 + 0.5
    return normalised_hash < test_fraction


def train_test_label(
    key_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Label each row ``test`` or ``train`` according to :func:`is_test_row`."""
    return when(is_test_row(key_col, test_fraction, seed), "test").otherwise("train")
