"""Toxicity scoring with a classifier chain: one linear model per category, each fed the earlier models' predictions.

A model's features are the words and word prefixes of the whole text, its length, and the probabilities of the
earlier categories. During training these probabilities are predicted out of fold, so that a later model weights an
earlier one according to its performance on unseen documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    lower,
    split,
    xxhash64,
)

from caretally.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from caretally.llm.texts import ALPHANUMERIC, TextBlock, make_text_udf, sanitize_text
from caretally.runtime.workspace import stage

Counts = TypeVar("Counts", np.ndarray, Column)

# Keywords that assign categories to documents already labelled toxic. They are not used for scoring.
CATEGORY_WORDS = {
    "insult": "clown cretin dumb fool idiot imbecile jerk loser moron pathetic stupid".split(),
    "contempt": "disgusting filth garbage parasite scum subhuman trash vermin vile worthless".split(),
    "threat": "behead kill lynch murder shoot stab strangle".split(),
}

_STEM_BYTES = 4
_TERM_BITS = 40
_MIN_Z_SCORE = 3.0
_MIN_LIFT = 2.0


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the ordered ``categories``, the sorted hashes of the selected ``terms`` and per-model ``weights``."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for each text."""
        term_matrix, lengths = _to_sparse_matrix(
            _lookup_known_terms(texts, self.terms), len(self.terms)
        )
        predictions: list[np.ndarray] = []
        for weights in self.weights:
            predictions.append(
                sigmoid(
                    _build_feature_matrix(term_matrix, lengths, predictions).times(
                        weights
                    )
                )
            )
        return pa.StructArray.from_arrays(
            [np.where(lengths > 0, probs, 0.0) for probs in predictions],
            self.categories,
        )


def with_categories(
    examples: DataFrame, category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS
) -> DataFrame:
    """Add a 0/1 column per category, set to 1 where a text labelled ``toxic`` contains one of the category's keywords."""
    words = split(lower(sanitize_text("text")), r"[^\p{L}\p{N}]+")
    return examples.withColumns(
        {
            category: (
                (col("toxic") == 1) & arrays_overlap(words, lit(list(keywords)))
            ).cast("int")
            for category, keywords in category_words.items()
        }
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_terms: int = 4096,
) -> ClassifierChain:
    """Fit a chain on the output of :func:`~caretally.llm.tables.sample_labelled_documents`, with a 0/1 column per category.

    Spark counts the terms and selects the ``max_terms`` most predictive of any category. Only their indices are
    collected, so the driver holds at most that many values per example. Examples are deduplicated, and a null label
    counts as 0. A category with no positive examples gets a near-zero probability.
    """
    targets = array(
        *(coalesce(col(category).cast("int"), lit(0)) for category in categories)
    )
    deduplicated = stage(
        examples.select(
            sanitize_text("text").alias("text"), targets.alias("targets")
        ).distinct()
    )
    terms = _select_informative_terms(deduplicated, max_terms)
    encode = make_text_udf(
        lambda texts: _lookup_known_terms(texts, terms),
        "positions array<int>, n_words bigint",
    )
    encoded = deduplicated.select(
        xxhash64("text").alias("key"), encode("text").alias("known"), "targets"
    )
    sample = encoded.toArrow().sort_by("key")

    term_matrix, lengths = _to_sparse_matrix(
        sample["known"].combine_chunks(), len(terms)
    )
    labels = pc.list_flatten(sample["targets"]).to_numpy().reshape(-1, len(categories))
    weights = fit_chain_models(
        term_matrix, lengths, labels, sample["key"].to_numpy() % n_folds
    )
    return ClassifierChain(tuple(categories), terms, weights)


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` for each category, ``score`` (the last category's probability) and a ``toxic`` flag.

    The threshold is inclusive. A text without words scores 0.
    """
    schema = ", ".join(f"`{category}` double" for category in chain.categories)
    probs = make_text_udf(chain.probabilities, schema)("text")
    score = probs[chain.categories[-1]]
    category_columns = {
        f"p_{category}": probs[category] for category in chain.categories
    }
    return documents.withColumns(
        {"toxic": score >= threshold, "score": score, **category_columns}
    )


def fit_chain_models(
    term_matrix: SparseMatrix,
    lengths: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
) -> tuple:
    """Fit one model per ``labels`` column, using earlier models' out-of-fold predictions, and return the weights."""
    model_weights, earlier_probs = [], []
    for targets in labels.T:
        model_weights.append(
            _fit_chain_model(
                term_matrix, lengths, earlier_probs, targets, np.ones(len(targets))
            )
        )
        if len(model_weights) < labels.shape[1]:
            earlier_probs.append(
                predict_out_of_fold(
                    term_matrix, lengths, earlier_probs, targets, fold_ids
                )
            )
    return tuple(model_weights)


def predict_out_of_fold(
    term_matrix: SparseMatrix,
    lengths: np.ndarray,
    earlier_probs: Sequence[np.ndarray],
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    features = _build_feature_matrix(term_matrix, lengths, earlier_probs)
    probs = np.zeros(len(targets))
    for fold in np.unique(fold_ids):
        weights = _fit_chain_model(
            term_matrix,
            lengths,
            earlier_probs,
            targets,
            (fold_ids != fold).astype(float),
        )
        probs = np.where(fold_ids == fold, sigmoid(features.times(weights)), probs)
    return probs


def _fit_chain_model(
    term_matrix: SparseMatrix,
    lengths: np.ndarray,
    earlier_probs: Sequence[np.ndarray],
    targets: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Fit one model, using only the rows in ``train_mask`` for both feature selection and training.

    A term's L2 penalty decreases with its naive Bayes log ratio, so that rare but predictive words outweigh common ones.
    """
    n_terms = term_matrix.shape[1]
    n_positive = (train_mask * targets).sum()
    n_negative = (train_mask * (1 - targets)).sum()
    if not n_positive:
        return np.concatenate(
            [np.zeros(n_terms + 1 + len(earlier_probs)), [-np.log(n_negative + 100)]]
        )
    pos_counts = term_matrix.column_sums(train_mask * targets)
    neg_counts = term_matrix.column_sums(train_mask * (1 - targets))
    base_rate = n_positive / (n_positive + n_negative)
    is_informative = _is_informative(pos_counts, pos_counts + neg_counts, base_rate)
    log_ratio = np.log((pos_counts + base_rate) / (n_positive + 1)) - np.log(
        (neg_counts + 1) / (n_negative + 1)
    )
    keep = is_informative[term_matrix.columns] & (train_mask[term_matrix.rows] > 0)
    filtered = SparseMatrix(
        term_matrix.rows[keep],
        term_matrix.columns[keep],
        term_matrix.values[keep],
        term_matrix.shape,
    )
    l2_penalty = np.concatenate(
        [10 / np.maximum(log_ratio, 0.1) ** 4, np.ones(1 + len(earlier_probs)), [0.01]]
    )
    return fit_logistic(
        _build_feature_matrix(filtered, lengths, earlier_probs),
        targets,
        train_mask,
        l2_penalty,
    )


def _build_feature_matrix(
    term_matrix: SparseMatrix, lengths: np.ndarray, earlier_probs: Sequence[np.ndarray]
) -> SparseMatrix:
    """Stack the term indicators, the log length relative to a 300-word page, earlier probabilities and an intercept."""
    dense = np.column_stack(
        [np.log((lengths + 1) / 300), *earlier_probs, np.ones(len(lengths))]
    )
    return term_matrix.beside(SparseMatrix.of(dense))


def _z_score(positives: Counts, total: Counts, base_rate: float) -> Counts:
    """Return the z-score of a term's positive count against the count expected at the base rate."""
    return (positives - total * base_rate) / (
        total * base_rate * (1 - base_rate) + 1e-9
    ) ** 0.5


def _is_informative(positives: Counts, total: Counts, base_rate: float) -> Counts:
    """Return whether a term meets both the lift and z-score thresholds for positive examples.

    The z-score alone is not enough, because a large sample makes even a tiny effect significant.
    """
    has_min_lift = (
        positives * (1 - base_rate) >= _MIN_LIFT * (total - positives) * base_rate
    )
    return has_min_lift & (_z_score(positives, total, base_rate) >= _MIN_Z_SCORE)


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    labelled = examples.select("text", array_max("targets").alias("positive"))
    base_rate = labelled.agg(avg("positive")).first()[0] or 0.0
    term = explode_outer(
        make_text_udf(_extract_term_lists, "array<bigint>")("text")
    ).alias("term")
    term_counts = (
        labelled.select(term, "positive")
        .groupBy("term")
        .agg(F.sum("positive"), count("*"))
        .dropna()
    )
    stats = term_counts[1], term_counts[2], base_rate
    top_terms = (
        term_counts.where(_is_informative(*stats))
        .orderBy(_z_score(*stats).desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term hash) pairs as two arrays, and each text's word count."""
    block = TextBlock(pc.utf8_lower(texts))
    words = block.words(ALPHANUMERIC)
    word_hashes = block.hashes(words.starts, words.ends)
    stem_hashes = ~block.hashes(
        words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )
    hashes = (np.concatenate([word_hashes, stem_hashes]) >> (64 - _TERM_BITS)).view(
        np.int64
    )
    pairs = np.sort(np.tile(words.owners, 2) << _TERM_BITS | hashes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> _TERM_BITS, pairs & ((1 << _TERM_BITS) - 1), words.counts


def _to_list_array(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32), values
    )


def _extract_term_lists(texts: pa.Array) -> pa.ListArray:
    text_indices, hashes, _ = _extract_terms(texts)
    return _to_list_array(text_indices, hashes, len(texts))


def _lookup_known_terms(texts: pa.Array, terms: np.ndarray) -> pa.StructArray:
    text_indices, hashes, n_words = _extract_terms(texts)
    positions = (
        pc.index_in(pa.array(hashes), pa.array(terms, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    known_positions = _to_list_array(
        text_indices[positions >= 0], positions[positions >= 0], len(texts)
    )
    return pa.StructArray.from_arrays(
        [known_positions, n_words], ["positions", "n_words"]
    )


def _to_sparse_matrix(
    encoded: pa.StructArray, n_terms: int
) -> tuple[SparseMatrix, np.ndarray]:
    positions = encoded.field("positions")
    rows = pc.list_parent_indices(positions).to_numpy()
    columns = positions.flatten().to_numpy().astype(np.int64)
    return (
        SparseMatrix(rows, columns, np.ones(len(rows)), (len(encoded), n_terms)),
        encoded.field("n_words").to_numpy(),
    )
