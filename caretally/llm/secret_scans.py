"""Detect and redact credentials using fixed rules and a character-level network that scores candidates in context."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, length, lit, pmod, xxhash64

from caretally.llm.char_network import (
    CandidateContext,
    Weights,
    predict_log_odds,
    train,
)
from caretally.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from caretally.llm.secret_candidates import KINDS, RULE_KINDS, find_candidates
from caretally.llm.texts import make_text_udf, sanitize_text

Secret = tuple[str, int, int, float, int]

REDACTED = "[REDACTED]"

_SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>>"
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "match_start": pa.int64(),
    }
)
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling parameters and the probability threshold for each candidate kind."""

    weights: Weights
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, candidates: list[CandidateContext]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret, given its surrounding text."""
        return sigmoid(
            self.slope * predict_log_odds(self.weights, candidates) + self.intercept
        )


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_rows: int = 50_000,
    steps: int = 500,
) -> SecretModel:
    """Train on a hash-based sample of at most ``max_rows`` labelled findings.

    ``findings`` must match :data:`~caretally.llm.secret_examples.FINDINGS_SCHEMA`. A quarter of the values is held out
    to calibrate the network (Platt, 1999) and to lower each kind's threshold from 0.5 until its recall reaches
    ``min_recall``. Findings with a null label or value are dropped, and the rest are deduplicated. Raises
    ``ValueError`` unless both labels occur in both the training and calibration sets.
    """
    text_columns = [
        sanitize_text(name).alias(name) for name in ("kind", "before", "value", "after")
    ]
    valid_df = (
        findings.dropna(subset=["value", "is_secret"])
        .select(*text_columns, "is_secret")
        .distinct()
    )
    split_df = valid_df.withColumn(
        "held", pmod(xxhash64("value"), lit(_CALIBRATION_MODULUS)) == 0
    )
    sample = split_df.orderBy(xxhash64(*valid_df.columns)).take(max_rows)
    if len({(row.held, row.is_secret) for row in sample}) < 4:
        raise ValueError(
            "There are too few findings of each label to both train and calibrate."
        )
    train_rows, holdout_rows = (
        [row for row in sample if row.held == is_holdout]
        for is_holdout in (False, True)
    )

    weights = train(*_split_inputs_and_labels(train_rows), steps)
    candidates, labels = _split_inputs_and_labels(holdout_rows)
    logits = predict_log_odds(weights, candidates)
    smoothed_labels = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design_matrix = SparseMatrix.of(
        np.column_stack([logits, np.ones(len(holdout_rows))])
    )
    slope, intercept = fit_logistic(
        design_matrix, smoothed_labels, np.ones(len(holdout_rows)), np.full(2, 1e-3)
    )

    probabilities = sigmoid(slope * logits + intercept)
    kinds = np.array([row.kind for row in holdout_rows])
    thresholds = {
        kind: find_recall_threshold(probabilities[labels & (kinds == kind)], min_recall)
        for kind in KINDS
    }
    return SecretModel(weights, float(slope), float(intercept), thresholds)


def find_recall_threshold(
    positive_probabilities: np.ndarray, min_recall: float
) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``min_recall`` on the given positive examples."""
    max_false_negatives = int((1 - min_recall) * len(positive_probabilities) + 1e-9)
    return float(np.sort(positive_probabilities)[max_false_negatives:].min(initial=0.5))


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start``, exclusive ``end`` and ``probability`` of each secret.

    Secrets are sorted by start, then kind, and offsets are in code points. Rule-based matches from
    :mod:`~caretally.llm.secret_candidates` are always included. Any other candidate is included if it meets its kind's
    threshold and is not contained in an earlier secret. ``start`` is the offset of the value; ``match_start`` also
    covers the preceding cue, such as ``password =``.
    """
    scan_udf = make_text_udf(
        lambda texts: pa.array(_scan_texts(texts, model), pa.list_(_SECRET_ARROW_TYPE)),
        _SECRETS_SCHEMA,
    )
    return documents.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    documents: DataFrame, model: SecretModel, marker: str = REDACTED
) -> DataFrame:
    """Replace each contiguous span of secrets with one ``marker``.

    No rows are dropped, and rows without secrets are unchanged. If an ``n_chars`` column exists, it is updated to the
    length of the redacted text.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scan_results = zip(texts, _scan_texts(texts, model), strict=True)
        redacted_texts = [
            _redact_text(text.as_py(), secrets, marker) if secrets else None
            for text, secrets in scan_results
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = make_text_udf(redact_batch, "string")("text")
    updated_columns = {"text": coalesce(redacted, "text")}
    if "n_chars" in documents.columns:
        updated_columns["n_chars"] = coalesce(length(redacted), "n_chars")
    return documents.withColumns(updated_columns)


def _split_inputs_and_labels(
    rows: list[Row],
) -> tuple[list[CandidateContext], np.ndarray]:
    return [(row.before, row.value, row.after) for row in rows], np.array(
        [row.is_secret for row in rows]
    )


def _scan_texts(texts: pa.Array, model: SecretModel) -> list[list[Secret]]:
    candidates_by_text = find_candidates(texts)
    contexts = []
    for text, candidates in zip(texts, candidates_by_text, strict=True):
        if candidates:
            full_text = text.as_py()
            contexts += [candidate.in_context(full_text) for candidate in candidates]
    probabilities = iter(model.probabilities(contexts).tolist())

    secrets_by_text = []
    for candidates in candidates_by_text:
        secrets, max_end = [], 0
        for (kind, start, end, match_start), probability in zip(
            candidates, probabilities, strict=False
        ):
            if kind in RULE_KINDS or (
                probability >= model.thresholds[kind] and end > max_end
            ):
                secrets.append((kind, start, end, probability, match_start))
                max_end = max(max_end, end)
        secrets_by_text.append(secrets)
    return secrets_by_text


def _redact_text(text: str, secrets: list[Secret], marker: str) -> str:
    segments, position = [], 0
    for _, start, end, *_ in secrets:
        if start > position or not segments:
            segments += [text[position:start], marker]
        position = max(position, end)
    return "".join([*segments, text[position:]])
