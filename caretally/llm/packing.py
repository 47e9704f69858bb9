"""Pack document pieces into as few fixed-length training sequences as possible.

Only the length histogram is collected to the driver, where :mod:`caretally.llm.packing_plan` turns it into packing
patterns. Each piece is then ranked among pieces of the same length, and its rank determines its position in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from caretally.llm.packing_plan import Pattern, plan_sequences
from caretally.runtime.literals import literal_table
from caretally.runtime.parallelism import get_task_count
from caretally.runtime.workspace import stage

SEQUENCE_TOKENS = 1024

_BUCKETS_PER_TASK = 8
_RUNS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, each bigint"


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`~caretally.llm.tokenization.split_into_pieces`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows each get their own position.
    Raises ``ValueError`` if any ``length`` is not between 1 and ``capacity``.
    """
    staged_df = stage(pieces.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(staged_df, capacity)
    # The plan depends only on the histogram, so its size is bounded by the capacity.
    runs_df = literal_table(
        pieces.sparkSession, _iter_plan_runs(plan_sequences(histogram)), _RUNS_SCHEMA
    )
    joined_df = _rank_within_length(staged_df, histogram).join(
        broadcast(runs_df), "length"
    )
    return joined_df.where("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids",
                lit(b""),
                lambda acc, token_ids: concat(acc, token_ids),
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces are not from 1 to {capacity} tokens long."
        )
    return histogram


def _iter_plan_runs(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each distinct length in each pattern, as ``_RUNS_SCHEMA`` rows."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * per_sequence, first_sequence, offset, per_sequence
            next_rank[length] += repeats * per_sequence
            offset += length * per_sequence
        first_sequence += repeats


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each ``row`` with its ``length`` and its zero-based ``rank`` among pieces of that length.

    To avoid skew, each length is hashed into a number of buckets proportional to its share of the pieces, so the many
    full-length pieces are ranked in parallel. The total is at most one bucket per length plus a few per task.
    """
    spark = pieces.sparkSession
    buckets_per_length = np.ceil(
        histogram / max(histogram.sum(), 1) * _BUCKETS_PER_TASK * get_task_count(spark)
    )
    hash_columns = [name for name, dtype in pieces.dtypes if dtype != "binary"]
    bucket = pmod(
        xxhash64(*hash_columns),
        get(_int_array(buckets_per_length), col("length").cast("int")),
    )
    bucketed_df = pieces.select(
        "length", bucket.alias("bucket"), struct("*").alias("row")
    )

    running_counts: Counter[int] = Counter()
    bucket_offsets = []
    for length, bucket_id, count in sorted(
        bucketed_df.groupBy("length", "bucket").count().collect()
    ):
        bucket_offsets.append((length, bucket_id, running_counts[length]))
        running_counts[length] += count
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("row")
    )
    offsets_df = broadcast(
        literal_table(
            spark, bucket_offsets, "length bigint, bucket bigint, before bigint"
        )
    )
    ranked_df = bucketed_df.withColumn("within", rank_in_bucket).join(
        offsets_df, ["length", "bucket"]
    )
    return ranked_df.select(
        "row", "length", (col("before") + col("within") - 1).alias("rank")
    )


def _int_array(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(str(int(value)) for value in values)})")
