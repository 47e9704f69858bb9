"""Tests for the character-level network and secret scanning. All credentials are fake and grant no access."""

import hashlib
import re

import numpy as np
import pytest

from caretally.llm.char_network import encode, forward, compute_gradients, init_weights
from caretally.llm.secret_examples import FINDINGS_SCHEMA, bootstrap_findings
from caretally.llm.secret_scans import (
    find_secrets,
    fit_secret_model,
    find_recall_threshold,
    redact_secrets,
)
from caretally.llm.tables import read_corpus_table
from tests.support import collect_sorted_rows, get_sample_dir

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
OPAQUE = "q7Zt0LmX4vRk9BwE2nHs8YcP5uJd"
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def corpus(spark):
    return read_corpus_table(spark, get_sample_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_secret_model(bootstrap_findings(corpus))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.05, values.shape)
        for name, values in init_weights(rng).items()
    }
    (symbols, _), labels = encode(
        [("key = ", OPAQUE, ";"), ("é", "plain", "")]
    ), np.array([1.0, 0.0])

    def compute_loss(name, delta):
        logits, _ = forward(weights | {name: weights[name] + delta}, symbols)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in compute_gradients(weights, symbols, labels).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_threshold_is_lowered_to_meet_target_recall():
    probabilities = np.array([0.1, 0.2, 0.3, *[0.9] * 7])
    assert [
        find_recall_threshold(probabilities, recall) for recall in (1, 0.9, 0.85, 0.5)
    ] == [0.1, 0.2, 0.2, 0.5]
    assert find_recall_threshold(np.array([]), 0.99) == 0.5


def test_model_has_high_recall_and_is_calibrated_on_holdout_findings(corpus, model):
    holdout_rows = bootstrap_findings(corpus, n_examples=3000, seed=1).collect()
    probabilities = model.probabilities(
        [(row.before, row.value, row.after) for row in holdout_rows]
    )
    labels = np.array([row.is_secret for row in holdout_rows])
    predictions = probabilities >= [model.thresholds[row.kind] for row in holdout_rows]
    assert predictions[labels].mean() > 0.98 and predictions[~labels].mean() < 0.02
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_model_detects_secrets_missed_by_rules_and_uses_context(documents, model):
    expected = {
        f"use {OPAQUE} to log in": ["opaque"],
        "mysql://root:Winter4821!@db.example.com": ["cued"],
        "pwd=your_password_here": [],
        "call defaultRequestHandlerFactory on report-2024-03-05-final.log": [],
        f"commit {HEX}": ["hex"],
        f"Authorization: Bearer {HEX}": ["hex"],
    }
    secrets_by_text = dict(
        collect_sorted_rows(find_secrets(documents(expected), model), "text", "secrets")
    )
    assert {
        text: [secret.kind for secret in secrets]
        for text, secrets in secrets_by_text.items()
    } == expected
    assert (
        secrets_by_text[f"commit {HEX}"][0].probability
        < 0.5
        < secrets_by_text[f"Authorization: Bearer {HEX}"][0].probability
    )


def test_redaction_removes_all_secrets_and_preserves_other_text(
    corpus, documents, model
):
    texts = [f'\U0001f600 token = "{HEX}-tail", {ACCESS}', "nothing here", None]
    assert collect_sorted_rows(
        redact_secrets(documents(texts), model), "doc_id", "text", "n_chars"
    ) == [
        (0, '\U0001f600 token = "[REDACTED]", [REDACTED]', 34),
        (1, "nothing here", 12),
        (2, None, 0),
    ]
    redacted_df = redact_secrets(corpus, model)
    assert find_secrets(redacted_df, model).where("size(secrets) > 0").isEmpty()
    assert collect_sorted_rows(corpus.exceptAll(redacted_df)) == collect_sorted_rows(
        corpus.where("lower(text) LIKE '%token = %'")
    )


def test_rejects_single_class_training_data(table):
    with pytest.raises(ValueError, match="too few findings"):
        fit_secret_model(
            table(
                [("hex", None, HEX, None, True), ("hex", "", None, "", False)],
                FINDINGS_SCHEMA,
            )
        )
