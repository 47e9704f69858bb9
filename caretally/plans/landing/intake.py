"""Validate expected files in the landing folder and route each to a target table by file name."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.text import empty_to_null, matches_glob
from caretally.operators.joins import skew_join
from caretally.operators.records import parse_by_header, matches_header_length
from caretally.operators.sets import union_with_label
from caretally.plans.landing.archive import (
    AWARD_FILE_GLOB,
    HOURS_FILE_GLOB,
    MILEAGE_FILE_GLOB,
    read_archived_files,
    restore_files,
)
from caretally.runtime.parallelism import run_concurrently
from caretally.runtime.settings import default_settings
from caretally.runtime.workspace import resolve_output_folder, stage
from caretally.sources.landing import list_files, read_records
from caretally.sources.numbered import AppendTable
from caretally.sources.parquet import write_table
from caretally.sources.transfer import copy_files, with_file_sizes

FILE_NAME_PATTERN = r"\A([a-z]+)_[0-9]{8}_[0-9]+\.(?:csv|json|log)\z"

# (pattern, target_table) pairs. A file is routed by the first pattern that matches its name.
ROUTES = (
    (HOURS_FILE_GLOB, "hours_feed"),
    (AWARD_FILE_GLOB, "awards_feed"),
    (MILEAGE_FILE_GLOB, "mileage_feed"),
)

Routes = DataFrame | Sequence[tuple[str, str]]

_LEDGER_SCHEMA = "file_name string, loaded_rows bigint, rejected_rows bigint"

_SMALL_FILES_CONF = {
    # With the default open cost of 4 MB per file, each task would read only a few KB and write tiny files too.
    "spark.sql.files.openCostInBytes": "64k",
    # Let a task write up to this many partitions concurrently instead of buffering and sorting all its records first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def check_arrivals(expected_files: DataFrame, landing_dir: str) -> DataFrame:
    """Validate each expected file's ``file_name``, ``arrived_at`` and ``declared_rows`` against the landing folder.

    ``status`` is the first of missing, bad_name, empty and count_mismatch that applies, otherwise ok.
    """
    records = read_records(expected_files.sparkSession, landing_dir, "*.csv")
    record_counts = records.groupBy("file_name").agg(count("line").alias("records"))
    file_sizes = with_file_sizes(
        expected_files.select("file_name", "arrived_at", "declared_rows"), landing_dir
    )
    is_existing_csv = col("file_name").endswith(".csv") & col("size_bytes").isNotNull()
    files = file_sizes.join(record_counts, "file_name", "left").withColumns(
        {
            "feed": empty_to_null(regexp_extract("file_name", FILE_NAME_PATTERN, 1)),
            "record_count": when(is_existing_csv, coalesce("records", lit(0))),
        }
    )
    status = (
        when(col("size_bytes").isNull() | col("arrived_at").isNull(), "missing")
        .when(col("feed").isNull(), "bad_name")
        .when(col("size_bytes") == 0, "empty")
        .when(col("record_count") != col("declared_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return files.select(
        "file_name",
        "feed",
        "size_bytes",
        "declared_rows",
        "record_count",
        status.alias("status"),
    )


def landing_file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each expected file's arrival, name, size and record count, and copy valid files to ``accepted``."""
    folder = resolve_output_folder(spark, "landing_file_manifest", output_dir)
    files = read_archived_files(spark, data_dir)
    landing_dir = restore_files(files, f"{folder}/landing")
    manifest = write_table(check_arrivals(files, landing_dir), f"{folder}/manifest")
    copy_files(manifest.where(col("status") == "ok"), landing_dir, f"{folder}/accepted")
    return manifest


def load_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    routes: Routes = ROUTES,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Load each new file into the table that ``routes`` maps its name to, and return row counts for all files.

    Records are written to ``tables/<target>`` as strings, and lines that do not match their header to ``errors/<target>``.
    Each target's ``ledger`` of loaded files is written last, which makes the load idempotent: a rerun skips files
    that are already loaded and, after a failure, retries only the unfinished targets.

    If given, ``inventory`` supplies the ``file_name`` of every file and is used instead of listing the folder.
    """
    folder, routes = resolve_output_folder(
        spark, "load_landing_folder", output_dir
    ), _validate_routes(routes)
    target_table = coalesce(
        *(when(matches_glob("file_name", pattern), table) for pattern, table in routes)
    )
    file_names = (
        list_files(spark, landing_dir)
        if inventory is None
        else inventory.select("file_name")
    )
    files = file_names.withColumn("target_table", target_table)
    ledgers = {
        table: AppendTable(spark, f"{folder}/ledger/{table}", _LEDGER_SCHEMA)
        for _, table in routes
    }

    def read_ledgers() -> DataFrame:
        return union_with_label(
            {target: ledger.read() for target, ledger in ledgers.items()},
            "target_table",
        )

    new_files = files.where(all_not_null("target_table")).join(
        read_ledgers(), files.columns, "left_anti"
    )
    if targets := [
        row.target_table
        for row in new_files.select("target_table").distinct().collect()
    ]:
        records = read_records(
            spark,
            landing_dir,
            *(pattern for pattern, table in routes if table in targets),
        )
        kind = (
            when(col("line").isNull(), "header")
            .when(matches_header_length(), "loaded")
            .otherwise("rejected")
        )
        with default_settings(spark, _SMALL_FILES_CONF):
            classified = skew_join(records, new_files, ["file_name"]).withColumn(
                "kind", kind
            )
            # Stage the records so that files are parsed only once and later steps can prune partitions.
            parsed = stage(classified, "target_table", "kind")
            load_tasks = [
                partial(_load_target, parsed, new_files, ledgers[name], folder, name)
                for name in targets
            ]
            run_concurrently(load_tasks, spark)
    return files.join(read_ledgers(), files.columns, "left").fillna(0)


def landing_load_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Routes = ROUTES,
) -> DataFrame:
    """Route every archived file to its target table by file name, quarantining malformed records."""
    folder = resolve_output_folder(spark, "landing_load_by_name", output_dir)
    delivered_files = read_archived_files(spark, data_dir).where(
        all_not_null("file_text")
    )
    inventory = stage(delivered_files.select("file_name"))
    return load_landing_folder(
        spark,
        restore_files(delivered_files, f"{folder}/landing"),
        folder,
        routes,
        inventory,
    )


def _load_target(
    parsed: DataFrame,
    new_files: DataFrame,
    ledger: AppendTable,
    folder: str,
    target: str,
) -> None:
    """Write one target's valid records and rejected lines, then record its new files in the ledger."""
    spark = parsed.sparkSession
    is_target = col("target_table") == target
    table = AppendTable(spark, f"{folder}/tables/{target}")
    error_table = AppendTable(spark, f"{folder}/errors/{target}")
    batch_number = ledger.next_number()
    is_rejected = col("kind") == "rejected"
    valid_records = parsed.where(is_target & ~is_rejected).drop("target_table", "kind")
    rows_by_kind = {
        "listed": new_files.where(is_target),
        "loaded_rows": table.write(
            parse_by_header(valid_records, {}, table.columns()), batch_number
        ),
        "rejected_rows": error_table.write(
            parsed.where(is_target & is_rejected).select("file_name", "line"),
            batch_number,
        ),
    }
    file_names = union_with_label(
        {kind: df.select("file_name") for kind, df in rows_by_kind.items()}, "kind"
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(kind)
        for kind in ("loaded_rows", "rejected_rows")
    ]
    ledger.write(file_names.groupBy("file_name").agg(*count_exprs), batch_number)


def _validate_routes(routes: Routes) -> list[tuple[str, str]]:
    if isinstance(routes, DataFrame):
        routes = routes.select("pattern", "target_table").collect()
    if not routes:
        raise ValueError("A configuration needs at least one route.")
    if invalid_names := [
        table for _, table in routes if not re.fullmatch(r"[A-Za-z]\w*", table)
    ]:
        raise ValueError(f"These are not plain table names: {invalid_names}.")
    return [(pattern, table) for pattern, table in routes]
