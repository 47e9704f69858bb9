"""Z-order layout for cases, enabling data skipping for filters on date or duration."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.sets import union_with_label
from caretally.runtime.parallelism import get_task_count
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.parquet import write_table
from caretally.sources.tables import read_table
from caretally.sources.zorder import (
    Ranges,
    compute_file_ranges,
    in_ranges,
    skippable_files,
    write_zordered,
)

CLUSTER_COLUMNS = ("service_date", "worked_hours")
MIN_FILES = 16

_MARCH_FILTER = {"service_date": (date(2024, 3, 1), date(2024, 3, 31))}
_LONG_CASE_FILTER = {"worked_hours": (4.0, 6.0)}
BENCHMARK_FILTERS = {
    "all": {},
    "march": _MARCH_FILTER,
    "long": _LONG_CASE_FILTER,
    "both": _MARCH_FILTER | _LONG_CASE_FILTER,
}


def cases_zorder_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: int | None = None,
    filters: Mapping[str, Ranges] = BENCHMARK_FILTERS,
) -> DataFrame:
    """Write cases Z-ordered by date and duration, and return the rows that match each filter.

    The ``file_ranges`` table holds each file's min and max values, and ``probe_skipping`` the number of files each
    filter can skip. By default, the number of ``files`` scales with the cluster size.
    """
    folder = resolve_output_folder(spark, "cases_zorder_layout", output_dir)
    cases = read_table(spark, data_dir, "patient_cases")
    files = files or max(get_task_count(spark), MIN_FILES)
    clustered = write_zordered(
        cases, f"{folder}/cases", CLUSTER_COLUMNS, "case_id", files
    )
    file_ranges = write_table(
        compute_file_ranges(clustered, CLUSTER_COLUMNS), f"{folder}/file_ranges"
    )
    write_table(skippable_files(file_ranges, filters), f"{folder}/probe_skipping")
    matches = union_with_label(
        {name: clustered.where(in_ranges(bounds)) for name, bounds in filters.items()},
        "probe",
    )
    return matches.select("probe", "case_id", *CLUSTER_COLUMNS)
