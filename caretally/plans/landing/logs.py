"""Archive plain-text transfer logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.changes import split_by_arrival_time
from caretally.operators.cleaning import count_duplicates
from caretally.plans.landing.archive import (
    TRANSFER_LOG_GLOB,
    read_archived_files,
    restore_files,
)
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.landing import read_lines
from caretally.sources.parquet import replacing_writer


def archive_logs(
    spark: SparkSession, logs_dir: str, archive_dir: str, *, afresh: bool = False
) -> None:
    """Append the lines of a folder's transfer logs to a text archive, or overwrite the archive if ``afresh`` is set."""
    lines = read_lines(spark, logs_dir, TRANSFER_LOG_GLOB)
    writer = (
        replacing_writer(lines, archive_dir) if afresh else lines.write.mode("append")
    )
    writer.text(archive_dir)


def transfer_log_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Overwrite the archive with the logs from before ``cutoff``, append the rest, and count each line's occurrences."""
    folder = resolve_output_folder(spark, "transfer_log_archive", output_dir)
    earlier_logs, later_logs = split_by_arrival_time(
        read_archived_files(spark, data_dir, TRANSFER_LOG_GLOB), "arrived_at", [cutoff]
    )
    archive_dir = f"{folder}/archive"
    archive_logs(
        spark,
        restore_files(earlier_logs, f"{folder}/earlier_logs"),
        archive_dir,
        afresh=True,
    )
    archive_logs(spark, restore_files(later_logs, f"{folder}/later_logs"), archive_dir)
    return count_duplicates(read_lines(spark, archive_dir).toDF("line_text"))
