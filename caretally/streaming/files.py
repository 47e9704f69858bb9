"""Streaming ingestion of delimited files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caretally.functions import all_not_null
from caretally.functions.delimited import get_field_at
from caretally.plans.landing.archive import (
    AWARD_FILE_GLOB,
    read_archived_files,
    restore_files,
)
from caretally.plans.landing.feeds import AWARD_TYPES
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.landing import (
    FILE_SCAN_SCHEMA,
    select_file_metadata,
    read_file_records,
)
from caretally.sources.numbered import AppendTable
from caretally.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    arrival_waves,
    process_available_and_stop,
)
from caretally.streaming.sinks import start_foreach_batch_sink


def raw_awards_table(spark: SparkSession, target_dir: str) -> AppendTable:
    """Return the raw table of ingested award records, with string columns and the source file name."""
    return AppendTable(
        spark,
        target_dir,
        ", ".join(f"{name} string" for name in ("file_name", *AWARD_TYPES)),
    )


def start_award_ingest(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append the records of each award file in ``landing_dir`` to the raw table, exactly once.

    Producers must move files into the directory atomically. Modification times do not matter. A micro-batch holds
    only file metadata, and ``max_batch_bytes`` splits a backlog into batches of about that much data.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCAN_SCHEMA)
        .option("maxFileAge", "36500d")
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    fields = [
        get_field_at("fields", position).alias(name)
        for position, name in enumerate(AWARD_TYPES)
    ]

    def write_batch(files_df: DataFrame, batch_number: int) -> None:
        # If a file name contains a glob character, Spark lists the other files in its batch twice.
        records_df = read_file_records(files_df.distinct()).where(all_not_null("line"))
        raw_awards_table(spark, target_dir).write_once(
            records_df.select("file_name", *fields), batch_number
        )

    return start_foreach_batch_sink(
        select_file_metadata(reader.load(landing_dir, pathGlobFilter=AWARD_FILE_GLOB)),
        write_batch,
        checkpoint_dir,
        trigger_interval,
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay archived files into a landing directory and append each award file's records to a raw table."""
    folder = resolve_output_folder(spark, "stream_file_ingest", output_dir)
    target_dir = f"{folder}/raw_awards"
    for batch_df in arrival_waves(
        read_archived_files(spark, data_dir), "arrived_at", waves
    ):
        landing_dir = restore_files(batch_df, f"{folder}/landing")
        process_available_and_stop(
            start_award_ingest(spark, landing_dir, target_dir, f"{folder}/checkpoint")
        )
    return raw_awards_table(spark, target_dir).read()
