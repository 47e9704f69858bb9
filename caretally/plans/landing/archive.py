"""Access to the ``landing_files`` table, which lists each expected landing file and its content if it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretally.functions.text import matches_glob
from caretally.sources.tables import read_table
from caretally.sources.transfer import write_files

HOURS_FILE_GLOB = "hours_*.csv"
AWARD_FILE_GLOB = "awards_*.csv"
MILEAGE_FILE_GLOB = "mileage_*.csv"
COVERAGE_PAGE_GLOB = "coverage_*.json"
TRANSFER_LOG_GLOB = "transfer_*.log"


def read_archived_files(
    spark: SparkSession, data_dir: str, pattern: str = "*"
) -> DataFrame:
    """Return the ``landing_files`` rows whose full file name matches a glob pattern."""
    return read_table(spark, data_dir, "landing_files").where(
        matches_glob("file_name", pattern)
    )


def restore_files(files: DataFrame, folder: str) -> str:
    """Restore archived files byte for byte to a landing folder, and return its path."""
    write_files(files, folder)
    return folder
