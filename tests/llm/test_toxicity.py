"""Tests for the toxicity classifier chain. The abusive texts are synthetic test data."""

import random

import numpy as np
import pytest
from caretally.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from caretally.llm.toxicity import (
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
    with_categories,
)
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 4))
    targets = rng.random(500) < sigmoid(features @ [2, -1, 0, 0.5])
    weights = fit_logistic(
        SparseMatrix.of(features), targets.astype(float), np.ones(500), np.ones(4)
    )
    assert features.T @ (targets - sigmoid(features @ weights)) == pytest.approx(
        weights, abs=0.05
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    rng = np.random.default_rng(1)
    features = (rng.random((400, 6)) < 0.2).astype(float)
    targets = features[:, 0]
    fold_ids = np.arange(400) % 4
    baseline_probs, flipped_probs = (
        predict_out_of_fold(
            SparseMatrix.of(features), np.full(400, 50), [], labels, fold_ids
        )
        for labels in (targets, np.where(fold_ids == 0, 1 - targets, targets))
    )
    assert baseline_probs[fold_ids == 0] == pytest.approx(flipped_probs[fold_ids == 0])
    assert baseline_probs[fold_ids == 1] != pytest.approx(flipped_probs[fold_ids == 1])


def test_chain_distinguishes_categories_and_uses_them_to_predict_toxicity(
    table, documents
):
    rng = random.Random(2)
    suffixes = ["", "", "", "you idiot", "we kill"]
    rows = [
        (f"{generate_text(rng, rng.randint(5, 200))} {suffixes[i % 5]}", int(i % 5 > 2))
        for i in range(400)
    ]
    train_df = with_categories(table([*rows, (None, None)], "text string, toxic int"))
    chain = fit_chain(train_df, ["insult", "contempt", "threat", "toxic"])
    texts = [
        generate_text(rng, 50),
        "IDIOT, you",
        f"{generate_text(rng, 50_000)} we kill",
        generate_text(rng, 50_000),
        "",
        None,
    ]
    scored_df = score_toxicity(documents(texts), chain)
    assert collect_sorted_rows(
        scored_df.selectExpr(
            "doc_id", "p_insult > 0.5", "p_threat > 0.5", "toxic", "score = 0"
        )
    ) == [
        (0, False, False, False, False),
        (1, True, False, True, False),
        (2, False, True, True, False),
        (3, False, False, False, False),
        (4, False, False, False, True),
        (5, False, False, False, True),
    ]
    insult_weight, _, threat_weight = chain.weights[-1][-4:-1]
    assert insult_weight > 0 and threat_weight > 0
