"""From raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Null text is treated as empty, all other
columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from caretally.llm.decontamination import drop_contaminated
from caretally.llm.packing import SEQUENCE_TOKENS, pack_pieces
from caretally.llm.quality_classifier import drop_low_quality, fit_quality_model
from caretally.llm.secret_examples import bootstrap_findings
from caretally.llm.secret_scans import fit_secret_model, redact_secrets
from caretally.llm.simhash import SimHashConfig, drop_near_duplicates
from caretally.llm.tables import (
    compute_file_checksums,
    read_corpus_table,
    read_training_labels,
)
from caretally.llm.tokenization import split_into_pieces, tokenize
from caretally.runtime.filesystem import is_write_complete
from caretally.runtime.parallelism import repartition_if_small
from caretally.runtime.workspace import resolve_output_folder
from caretally.session import build_session
from caretally.sources.parquet import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects. Without labels, keep all."""
    return drop_low_quality(
        repartition_if_small(docs),
        fit_quality_model(docs, read_training_labels(spark, sf_dir)),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates, including repeated rows and empty texts."""
    return drop_near_duplicates(
        repartition_if_small(docs), SimHashConfig(shingle_words=4, radius=4)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No documents are dropped."""
    return redact_secrets(
        repartition_if_small(docs), fit_secret_model(bootstrap_findings(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a sequence and offset. An empty text yields one token."""
    chunks_df = split_into_pieces(tokenize(repartition_if_small(docs)), SEQUENCE_TOKENS)
    packed_df = pack_pieces(chunks_df.withColumn("ids_crc32", crc32("token_ids")))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output and returning the last.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.

    Raises:
        ValueError: If ``output_dir`` was created from different input files, so resuming would reuse stale results.
    """
    folder = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    if output_dir:
        _require_unchanged_input(spark, sf_dir, f"{folder}/input_checksums")
    for stage_name, stage_fn in STAGES:
        path = f"{folder}/{stage_name}"
        docs = (
            spark.read.parquet(path)
            if is_write_complete(spark, path)
            else write_table(stage_fn(spark, docs, sf_dir), path)
        )
    return docs


def _require_unchanged_input(spark: SparkSession, sf_dir: str, record: str) -> None:
    checksums_df = compute_file_checksums(
        spark, sf_dir, ["documents", "labels", "benchmark"]
    )
    if not is_write_complete(spark, record):
        write_table(checksums_df, record)
    elif changed_tables := sorted(
        row.table for row in checksums_df.subtract(spark.read.parquet(record)).collect()
    ):
        raise ValueError(
            f"These tables changed after {record} was written: {', '.join(changed_tables)}. Use a new folder."
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input, options.output)
