"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

The model uses n-grams of UTF-8 bytes, so it needs no vocabulary or tokenizer and keeps every n-gram in the corpus
without pruning. Each n-gram is packed into a little-endian integer: shifting right gives the next lower-order
n-gram, and masking out the top byte gives the context.

The model is stored as a table of ``key``, ``weight`` and ``total``. For an n-gram, the weight is its discounted count.
For a context, the weight is the sum of the discounts and the total is the sum of the counts. Tasks load the table as
arrays sorted by key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from caretally.llm.texts import iter_chunks, make_text_udf, sanitize_text
from caretally.operators.joins import skew_join, join_aggregate
from caretally.operators.sets import union_with_label
from caretally.runtime.parallelism import get_task_count
from caretally.runtime.workspace import stage

MAX_ORDER = 7
# Each entry takes 16 bytes.
MAX_BROADCAST_ENTRIES = 8_000_000
BLOCK_BYTES = 32 << 20

_CHUNK_BYTES = 2 << 20
# Sentinel bytes that never occur in valid UTF-8.
_BEGIN, _END = b"\xff", b"\xfe"
# The five prime constants of XXH64.
_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: its staged ``entries`` table, its n-gram ``order``, and whether it was fitted on two folds."""

    entries: DataFrame
    order: int
    in_halves: bool

    def part(self) -> Column:
        """Return the hash of language and fold that selects the submodel used to score a row."""
        return _language_key(self.in_halves, other_half=True)


def fit_kneser_ney(
    documents: DataFrame, order: int = 5, *, in_halves: bool = True
) -> KneserNeyModel:
    """Fit a model per ``lang`` on all n-grams in ``text``. A null language is treated as a separate language.

    A model underestimates the perplexity of its own training texts, especially unusual or heavily duplicated ones.
    To avoid this leakage, ``in_halves`` splits the corpus into two folds by text hash, and each text is later scored
    by the model of the other fold. Disable it to fit on one corpus and score another.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}, not {order}.")
    counts = stage(_compute_adjusted_counts(documents, order, in_halves))
    group_cols = ["language", "length"]
    discounted = join_aggregate(
        counts,
        counts.groupBy(*group_cols).agg(_estimate_discounts().alias("discounts")),
        group_cols,
    )
    discount = get("discounts", least("count", lit(3)).cast("int") - 1)
    ngrams = discounted.select(
        _key("gram", is_context=False), col("count") - discount, lit(0)
    )
    contexts = discounted.groupBy(
        _key("gram & (shiftleft(1L, 8 * (length - 1)) - 1)", is_context=True)
    )
    entries = ngrams.union(contexts.agg(F.sum(discount), F.sum("count"))).toDF(
        "key", "weight", "total"
    )
    staged = stage(
        entries.selectExpr("key", "float(weight) AS weight", "float(total) AS total")
    )
    return KneserNeyModel(staged, order, in_halves)


def with_log_probability(
    documents: DataFrame,
    model: KneserNeyModel,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each text's natural ``log_probability``, including the end marker, under the model for its ``lang``.

    Models with up to ``max_broadcast_entries`` entries are broadcast. For larger models, documents are hash-partitioned
    into blocks of about ``block_bytes``, and each block is joined to the entries it needs. Both strategies give the
    same results. Languages missing from the model fall back to a uniform distribution over bytes.
    """
    if model.entries.count() > max_broadcast_entries:
        return _score_in_blocks(documents, model, block_bytes)
    lookup = documents.sparkSession.sparkContext.broadcast(
        _build_lookup_arrays(model.entries.toArrow())
    )
    order = model.order
    score_udf = make_text_udf(
        lambda *columns: _score_texts(*columns, lookup.value, order),
        "double",
        _CHUNK_BYTES,
    )
    return documents.withColumn("log_probability", score_udf("text", model.part()))


def _language_key(in_halves: bool, *, other_half: bool) -> Column:
    fold = pmod(F.hash(sanitize_text("text")), lit(2)) == int(other_half)
    return xxhash64(col("lang").cast("string"), fold if in_halves else lit(True))


def _compute_adjusted_counts(
    documents: DataFrame, order: int, in_halves: bool
) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, _, texts in _group_by_language(
                batch["text"], batch["language"]
            ):
                ngrams, counts = _count_ngrams(texts, order)
                yield pa.record_batch(
                    {
                        "language": np.full(len(ngrams), language),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    texts = documents.select(
        sanitize_text("text"), _language_key(in_halves, other_half=False)
    ).toDF("text", "language")
    partial_counts = texts.mapInArrow(
        count_batches, "language bigint, gram bigint, count bigint"
    )
    counts_by_order = {
        order: stage(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("count").alias("count")
            )
        )
    }
    for length in range(order - 1, 0, -1):
        counts_by_order[length] = (
            counts_by_order[length + 1]
            .groupBy("language", shiftright("gram", 8).alias("gram"))
            .count()
        )
    # Each order adds a full set of shuffle partitions to the union, so coalesce to avoid writing many small files.
    return union_with_label(counts_by_order, "length").coalesce(
        get_task_count(documents.sparkSession)
    )


def _estimate_discounts() -> Column:
    """Estimate discounts for counts of 1, 2 and 3+ from the counts of counts, or use half the count if too sparse."""
    count_of_counts = {count: count_if(col("count") == count) for count in range(1, 5)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        count: count
        - (count + 1)
        * scale
        * try_divide(count_of_counts[count + 1], count_of_counts[count])
        for count in (1, 2, 3)
    }
    return array(
        *(
            when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)
            for count, estimate in estimates.items()
        )
    )


def _key(packed_sql: str, *, is_context: bool) -> Column:
    return xxhash64(
        "language",
        expr(f"({packed_sql}) | shiftleft(2L * length + {int(is_context)}, 56)"),
    )


def _lookup_keys(
    ngrams: np.ndarray, language: int, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the :func:`_key` values of each n-gram's suffix and that suffix's context, for lengths 1 to ``order``."""
    seed = _xxhash64(np.array([language]), np.array([42]))
    for length in range(1, order + 1):
        suffix = ngrams >> 8 * (order - length)
        context = suffix & ((1 << 8 * (length - 1)) - 1)
        yield _xxhash64(suffix | (2 * length) << 56, seed), _xxhash64(
            context | (2 * length + 1) << 56, seed
        )


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Compute XXH64 of 64-bit integers, matching Spark's ``xxhash64``."""
    lane = values.view(np.uint64) * _XXH64_PRIMES[1]
    state = (seed.view(np.uint64) + _XXH64_PRIMES[4] + 8) ^ (
        (lane << 31 | lane >> 33) * _XXH64_PRIMES[0]
    )
    state = (state << 27 | state >> 37) * _XXH64_PRIMES[0] + _XXH64_PRIMES[3]
    state = (state ^ state >> 33) * _XXH64_PRIMES[1]
    state = (state ^ state >> 29) * _XXH64_PRIMES[2]
    return (state ^ state >> 32).view(np.int64)


def _group_by_language(
    texts: pa.Array, languages: pa.Array
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    language_keys = languages.to_numpy()
    for language in np.unique(language_keys):
        row_indices = np.flatnonzero(language_keys == language)
        yield language, row_indices, texts.take(row_indices)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams ending at each byte and end marker, and the offset of each text's first n-gram."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padded = b"".join(_BEGIN * (order - 1) + text + _END for text in encoded)
    is_target = np.frombuffer(padded, np.uint8)[order - 1 :] != _BEGIN[0]
    int64_windows = np.ndarray(len(is_target), "<i8", padded + bytes(8), strides=(1,))
    starts = np.cumsum([0, *(len(text) + 1 for text in encoded[:-1])])
    return (int64_windows & ((1 << 8 * order) - 1))[is_target], starts


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    chunk_counts = [
        np.unique(_extract_ngrams(texts[chunk], order)[0], return_counts=True)
        for chunk in iter_chunks(texts, _CHUNK_BYTES)
    ]
    ngrams, counts = (
        np.concatenate(column) for column in zip(*chunk_counts, strict=True)
    )
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _build_lookup_arrays(entries: pa.Table) -> tuple[np.ndarray, ...]:
    """Return key, weight and total arrays sorted by key, with a trailing sentinel entry for missing keys."""
    sort_indices = np.argsort(entries["key"].to_numpy())
    sentinel = {
        "key": np.iinfo(np.int64).max,
        "weight": np.float32(0),
        "total": np.float32(0),
    }
    return tuple(
        np.append(entries[name].to_numpy()[sort_indices], value)
        for name, value in sentinel.items()
    )


def _score_texts(
    texts: pa.Array, languages: pa.Array, lookup: tuple[np.ndarray, ...], order: int
) -> pa.Array:
    scores = np.zeros(len(texts))
    for language, row_indices, language_texts in _group_by_language(texts, languages):
        ngrams, starts = _extract_ngrams(language_texts, order)
        encoded = pc.dictionary_encode(pa.array(ngrams))
        probabilities = _compute_probabilities(
            encoded.dictionary.to_numpy(), language, lookup, order
        )
        scores[row_indices] = np.add.reduceat(
            np.log(probabilities)[encoded.indices.to_numpy()], starts
        )
    return pa.array(scores)


def _compute_probabilities(
    ngrams: np.ndarray, language: int, lookup: tuple[np.ndarray, ...], order: int
) -> np.ndarray:
    keys, weights, totals = lookup

    def find_indices(query_keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(query_keys, return_inverse=True)
        positions = np.searchsorted(keys, unique_keys)
        return np.where(keys[positions] == unique_keys, positions, -1)[inverse]

    probabilities = np.full(len(ngrams), 1 / 256)
    for ngram_keys, context_keys in _lookup_keys(ngrams, language, order):
        context_indices = find_indices(context_keys)
        mass = (
            weights[find_indices(ngram_keys)] + weights[context_indices] * probabilities
        )
        np.divide(
            mass,
            totals[context_indices],
            out=probabilities,
            where=totals[context_indices] > 0,
        )
    return probabilities


def _score_in_blocks(
    documents: DataFrame, model: KneserNeyModel, block_bytes: int
) -> DataFrame:
    order = model.order
    language = model.part().alias("language")
    n_tasks = get_task_count(documents.sparkSession)
    total_bytes = (
        documents.agg(F.sum(octet_length(sanitize_text("text")) + 64)).first()[0] or 1
    )

    def partition_by_block(columns: str) -> DataFrame:
        block = pmod(
            xxhash64("doc_id", "text"), lit(math.ceil(total_bytes / block_bytes))
        ).alias("block")
        shuffled = documents.select(
            block, language, struct(columns).alias("row")
        ).repartition(n_tasks, "block")
        # Extract the text from the row struct after repartitioning to avoid shuffling it twice.
        return shuffled.withColumn("text", sanitize_text("row.text"))

    def get_required_keys(block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                np.unique(np.concatenate(keys_for_order))
                for language_key, _, texts in _group_by_language(
                    block["text"].combine_chunks(), block["language"]
                )
                for keys_for_order in _lookup_keys(
                    _count_ngrams(texts, order)[0], language_key, order
                )
            ]
        )
        return pa.table({"block": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        lookup = _build_lookup_arrays(entries)
        scores = [
            _score_texts(texts[chunk], block["language"][chunk], lookup, order)
            for chunk in iter_chunks(texts, _CHUNK_BYTES)
        ]
        return pa.table({"row": block["row"], "score": pa.concat_arrays(scores)})

    required_keys = stage(
        partition_by_block("text")
        .drop("row")
        .groupBy("block")
        .applyInArrow(get_required_keys, "block bigint, key bigint")
    )
    entries = skew_join(required_keys, model.entries, ["key"]).repartition(
        n_tasks, "block"
    )
    rows = partition_by_block("*")
    result_schema = StructType([rows.schema["row"], StructField("score", DoubleType())])
    scored = (
        rows.groupBy("block")
        .cogroup(entries.groupBy("block"))
        .applyInArrow(score_block, result_schema)
    )
    return scored.select(
        col("row").withField("log_probability", col("score")).alias("row")
    ).select("row.*")
