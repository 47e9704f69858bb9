"""Incremental loads, backfills and compaction for payment message tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caretally.functions.temporal import is_before, timestamp_literal
from caretally.runtime.filesystem import is_write_complete
from caretally.runtime.literals import literal_table
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.incremental import HighWaterMarkLoader
from caretally.sources.maintenance import (
    TARGET_FILE_BYTES,
    compact,
    overwrite_day_partitions,
)
from caretally.sources.parquet import (
    read_with_same_schema,
    write_partitioned,
    write_table,
)
from caretally.sources.tables import SCHEMAS, read_table

_PAYMENT_LOAD_COLUMNS = ("message_id", "claim_id", "posted_at", "enqueued_at", "amount")


def load_new_payments(events: DataFrame, target_dir: str) -> DataFrame:
    """Append the messages that arrived since the previous run and return the target table."""
    source = events.select(*_PAYMENT_LOAD_COLUMNS)
    loader = HighWaterMarkLoader(
        events.sparkSession, target_dir, source.schema, "enqueued_at"
    )
    loader.run(source)
    return loader.read()


def payments_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_cutoffs: Sequence[str | None] = ("2024-05-01", "2024-09-01", None, None),
) -> DataFrame:
    """Load payment messages incrementally, each run appending only those newer than the stored high-water mark.

    Each run reads the messages enqueued before its cutoff date, or all messages if the cutoff is None. By default
    three runs load the full year and a fourth is a no-op; a scheduled load passes ``[None]``.
    """
    if not run_cutoffs:
        raise ValueError("At least one run is needed.")
    target_dir = f"{resolve_output_folder(spark, 'payments_incremental_load', output_dir)}/payments"
    events = read_table(spark, data_dir, "payment_events")
    for cutoff in run_cutoffs:
        loaded = load_new_payments(
            events.where(is_before("enqueued_at", cutoff)) if cutoff else events,
            target_dir,
        )
    return loaded


def load_payment_days(events: DataFrame, table_dir: str) -> None:
    """Write daily partitions as a nightly load would, including only the messages that had arrived by midnight."""
    on_time_events = events.where(
        col("enqueued_at").cast("date") <= col("posted_at").cast("date")
    )
    write_partitioned(
        _build_daily_rows(on_time_events, "first"), table_dir, "posted_on", "message_id"
    )


def backfill_payment_days(
    events: DataFrame,
    table_dir: str,
    first_day: date,
    last_day: date = date.max,
    *,
    empty_missing_days: bool = False,
) -> DataFrame:
    """Overwrite a range of daily partitions, including late-arriving messages, and return the full table."""
    posted_at = col("posted_at")
    rows = _build_daily_rows(
        events.where(
            (posted_at >= timestamp_literal(first_day))
            & (posted_at.cast("date") <= last_day)
        ),
        "backfill",
    )
    overwrite_day_partitions(
        rows,
        table_dir,
        "posted_on",
        "message_id",
        first_day,
        last_day,
        empty_missing_days=empty_missing_days,
    )
    return read_with_same_schema(rows, table_dir).select(*rows.columns)


def payments_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: str = "2024-09-01",
    last_day: str = "9999-12-31",
    empty_missing_days: bool = False,
) -> DataFrame:
    """Backfill a date range of ``payments_by_day`` with late-arriving messages, leaving other partitions untouched.

    Runs the initial load first if the table does not exist yet. The job fails if an existing partition in the range
    no longer has any source messages, unless ``empty_missing_days`` is set, in which case the partition is emptied.
    """
    table_dir = f"{resolve_output_folder(spark, 'payments_partition_backfill', output_dir)}/payments_by_day"
    events = read_table(spark, data_dir, "payment_events")
    if not is_write_complete(spark, table_dir):
        load_payment_days(events, table_dir)
    date_range = date.fromisoformat(first_day), date.fromisoformat(last_day)
    return backfill_payment_days(
        events, table_dir, *date_range, empty_missing_days=empty_missing_days
    )


def compact_payments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a folder of small payment message files into a few large ones and return the compacted table.

    File counts and sizes before and after compaction are written to ``compaction_report``.
    """
    folder = resolve_output_folder(spark, "compact_payments", output_dir)
    schema = SCHEMAS["payment_events"]
    report = compact(
        spark, source_dir, f"{folder}/payment_events", schema, target_file_bytes
    )
    report_schema = "files_before bigint, bytes_before bigint, files_after bigint, bytes_after bigint"
    write_table(
        literal_table(spark, [astuple(report)], report_schema),
        f"{folder}/compaction_report",
    )
    return spark.read.schema(schema).parquet(f"{folder}/payment_events")


def _build_daily_rows(events: DataFrame, loaded_by: str) -> DataFrame:
    posted_on = col("posted_at").cast("date").alias("posted_on")
    return events.select(
        "message_id", posted_on, "carrier", "amount", lit(loaded_by).alias("loaded_by")
    ).distinct()
