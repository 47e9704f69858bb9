"""Readers for the corpus tables, and sampling of labelled documents for classifier training.

``documents`` has doc_id, text, lang, source and n_chars. ``labels`` has 0/1 quality and toxic labels for a subset of
doc_ids. ``benchmark`` has the item_id and text of evaluation items, and ``pages`` the page_id, url and html of web pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from caretally.llm.texts import sanitize_text
from caretally.operators.sets import union_with_label

HOLDOUT_MODULUS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_file_checksums(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    """Return a checksum per ``table`` of its file paths, sizes and modification times, without opening the files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    checksum = bit_xor(xxhash64("path", "length", "modificationTime")).alias("checksum")
    return union_with_label(
        {
            name: reader.load(f"{data_dir}/{name}.parquet").agg(checksum)
            for name in names
        },
        "table",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate classifiers. False for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % HOLDOUT_MODULUS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, targets: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and the 0/1 ``targets``.

    Label rows with a null or a value other than 0 or 1 are ignored. Conflicting labels for an id are resolved by
    majority vote, and a tie counts as 1. If several documents share an id, the minimum text is used.
    """
    valid_labels = labels.where(col("doc_id").isNotNull())
    for target in targets:
        valid_labels = valid_labels.where(col(target).cast("int").isin(0, 1))
    majority_votes = [
        (avg(col(target).cast("int")) >= 0.5).cast("int").alias(target)
        for target in targets
    ]
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    # Downsample first so that the final sort sees on the order of max_rows rows, regardless of the label count.
    candidates = valid_labels.where(
        sample_key < (2 * max_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = (
        candidates.groupBy("doc_id")
        .agg(*majority_votes)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    labelled_texts = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_texts.groupBy("doc_id", *targets).agg(
        F.min(sanitize_text("text")).alias("text")
    )
