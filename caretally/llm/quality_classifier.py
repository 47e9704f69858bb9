"""Classify document quality with boosted trees over text statistics. Scores depend only on the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from caretally.llm.boosted_trees import BoostingConfig, FlatTrees, fit_trees
from caretally.llm.tables import sample_labelled_documents
from caretally.llm.text_statistics import compute_document_statistics
from caretally.llm.texts import make_text_udf

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
KEEP_THRESHOLD = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    config: BoostingConfig | None = None,
) -> FlatTrees:
    """Train a model to predict ``labels.quality`` on a sample of at most ``max_rows`` documents.

    The sample comes from :func:`~caretally.llm.tables.sample_labelled_documents`. Features are computed on the
    executors, so the text is never collected. Without labels, every text scores 0.5.
    """
    features = make_text_udf(_build_feature_lists, "array<double>")("text").alias(
        "statistics"
    )
    sample_df = sample_labelled_documents(
        documents, labels, ["quality"], max_rows
    ).select("doc_id", features, "quality")
    examples = sample_df.toArrow().sort_by("doc_id")
    n_features = _build_feature_matrix(pa.array([""])).shape[1]
    feature_matrix = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, n_features)
    )
    return fit_trees(
        feature_matrix, examples["quality"].to_numpy(), config or BoostingConfig()
    )


def score_quality(
    documents: DataFrame, model: FlatTrees, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Empty texts are scored like any other, with all features equal to 0.
    """
    score = _quality_score(model)
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    documents: DataFrame, model: FlatTrees, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` predicts to be good, without adding columns."""
    return documents.where(_quality_score(model) >= threshold)


def _quality_score(model: FlatTrees) -> Column:
    return make_text_udf(
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )("text")


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _build_feature_lists(texts: pa.Array) -> pa.ListArray:
    matrix = _build_feature_matrix(texts)
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
