"""Tests for the boosted-tree quality classifier and the document statistics it uses as features."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caretally.llm.boosted_trees import BoostingConfig, fit_trees
from caretally.llm.logistic import sigmoid
from caretally.llm.tables import sample_labelled_documents
from caretally.llm.text_statistics import compute_document_statistics
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows


def test_flat_trees_learn_feature_interaction_and_match_reference_traversal():
    feature_matrix = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((feature_matrix[:, 0] > 0.3) ^ (feature_matrix[:, 1] > -0.2)).astype(int)
    model = fit_trees(
        feature_matrix[:2000], labels[:2000], BoostingConfig(trees=40, depth=3)
    )
    probabilities = model.probabilities(feature_matrix[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97

    def predict_by_traversal(row):
        logit = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return sigmoid(logit)

    assert probabilities[:50] == pytest.approx(
        [predict_by_traversal(row) for row in feature_matrix[2000:2050]]
    )


def test_statistics_are_finite_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batch_stats = np.column_stack(
        list(compute_document_statistics(pa.array(texts)).values())
    )
    per_document_stats = [
        np.concatenate(list(compute_document_statistics(pa.array([text])).values()))
        for text in texts
    ]
    assert np.isfinite(batch_stats).all()
    assert batch_stats.tolist() == np.array(per_document_stats).tolist()


def test_sample_respects_size_limit_and_handles_conflicting_or_invalid_labels(
    table, documents
):
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 1),
    ]
    labels_df = table(label_rows, "doc_id bigint, quality int")
    documents_df = documents(["a", None, "c", "d"])
    assert collect_sorted_rows(
        sample_labelled_documents(
            documents_df.union(documents_df), labels_df, ["quality"], 10
        )
    ) == [(0, 1, "a"), (1, 0, "")]
    assert (
        sample_labelled_documents(
            documents_df, labels_df.where("doc_id < 9"), ["quality"], 1
        ).count()
        == 1
    )
