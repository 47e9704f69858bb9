"""Delimited feed ingestion: malformed record handling and schema validation, evolution and inference."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from caretally.functions import all_not_null
from caretally.functions.text_types import convert
from caretally.operators.changes import split_by_arrival_time
from caretally.operators.quality import DataQualityError
from caretally.operators.records import (
    parse_by_header,
    parse_by_position,
    matches_header_length,
    infer_types,
    validate_schema,
)
from caretally.operators.sets import union_with_label
from caretally.plans.landing.archive import (
    AWARD_FILE_GLOB,
    HOURS_FILE_GLOB,
    MILEAGE_FILE_GLOB,
    read_archived_files,
    restore_files,
)
from caretally.runtime.parallelism import run_concurrently
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.landing import read_records, parse_text_records
from caretally.sources.numbered import AppendTable
from caretally.sources.parquet import write_table

AWARD_TYPES = {
    "full_name": "string",
    "facility": "string",
    "bonus_type": "string",
    "effective_date": "date",
    "total_amount": "number",
}
HOURS_TYPES = {
    "first_name": "string",
    "last_name": "string",
    "period_start": "date",
    "location_id": "string",
    "pay_code": "string",
    "scheduled_hours": "number",
    "hours_rounded": "number",
}
CURRENT_HOURS_TYPES = HOURS_TYPES | {"cost_center": "string"}
SCHEMALESS_FEEDS = {"awards": AWARD_FILE_GLOB, "mileage": MILEAGE_FILE_GLOB}
MALFORMED_MODES = ("keep", "drop", "fail")


def load_award_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    mode: str = "keep",
) -> DataFrame:
    """Load a folder's award files into the typed table ``awards``.

    ``mode`` controls how malformed records are handled. ``keep`` writes their raw lines to ``quarantine`` and returns
    them with the valid records, ``drop`` discards them, and ``fail`` raises before anything is written.
    """
    if mode not in MALFORMED_MODES:
        raise ValueError(f"mode must be one of {MALFORMED_MODES}, not {mode!r}.")
    folder = resolve_output_folder(spark, "load_award_files", output_dir)
    records = parse_by_position(
        read_records(spark, landing_dir, AWARD_FILE_GLOB), AWARD_TYPES
    )
    malformed = records.where(all_not_null("bad_line")).select("file_name", "bad_line")
    if mode == "fail" and (first_malformed := malformed.first()):
        raise DataQualityError(
            f"{first_malformed.file_name} holds a malformed record; no awards were loaded."
        )
    awards = write_table(
        records.where(col("bad_line").isNull()).drop("bad_line"), f"{folder}/awards"
    )
    if mode != "keep":
        return awards
    return awards.unionByName(
        write_table(malformed, f"{folder}/quarantine"), allowMissingColumns=True
    )


def awards_malformed_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "keep",
) -> DataFrame:
    """Load the archived award files with their declared schema, and keep, drop or fail on malformed records."""
    folder = resolve_output_folder(spark, "awards_malformed_records", output_dir)
    landing_dir = restore_files(
        read_archived_files(spark, data_dir, AWARD_FILE_GLOB), f"{folder}/landing"
    )
    return load_award_files(spark, landing_dir, folder, mode)


def hours_schema_validation(
    spark: SparkSession, data_dir: str, expected_types: Mapping[str, str] = HOURS_TYPES
) -> DataFrame:
    """Validate each hours file against the expected schema, reporting missing columns, extra columns and type mismatches."""
    return validate_schema(
        parse_text_records(read_archived_files(spark, data_dir, HOURS_FILE_GLOB)),
        expected_types,
    )


def append_with_schema_evolution(
    table: AppendTable, files: DataFrame, column_types: Mapping[str, str], load_run: int
) -> None:
    """Append a batch with only the columns present in its files, evolving the schema without rewriting the table.

    Records whose field count does not match the header are skipped. A rerun only ingests files not already loaded.
    """
    is_rerun = table.next_number() > load_run
    if is_rerun:
        files = files.join(
            table.read().select("file_name").distinct(), "file_name", "left_anti"
        )
    valid_records = (
        parse_text_records(files)
        .where(matches_header_length())
        .withColumn("load_run", lit(load_run))
    )
    if not (is_rerun and valid_records.where(all_not_null("line")).isEmpty()):
        table.append(parse_by_header(valid_records, column_types, table.columns()))


def copy_without_column(table: AppendTable, column: str, target_dir: str) -> DataFrame:
    """Copy the table to ``target_dir`` with one column dropped, and return the copy."""
    df = table.read()
    if column not in df.columns:
        raise ValueError(f"The table has no column {column!r}; it has {df.columns}.")
    return write_table(df.drop(column), target_dir)


def hours_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-07-01",
    drop_column: str | None = None,
) -> DataFrame:
    """Load hours files into one table, using each file's header to handle added, removed and reordered columns.

    Files that arrived before ``cutoff`` form the first batch, and the rest form the second. If ``drop_column`` is
    set, the table is also rewritten without that column as ``hours_rewritten``.
    """
    folder = resolve_output_folder(spark, "hours_schema_evolution", output_dir)
    table = AppendTable(spark, f"{folder}/hours")
    batches = split_by_arrival_time(
        read_archived_files(spark, data_dir, HOURS_FILE_GLOB), "arrived_at", [cutoff]
    )
    for load_run, files in enumerate(batches, start=1):
        append_with_schema_evolution(table, files, CURRENT_HOURS_TYPES, load_run)
    hours_df = (
        copy_without_column(table, drop_column, f"{folder}/hours_rewritten")
        if drop_column
        else table.read()
    )
    columns = [
        (
            name
            if name in hours_df.columns
            else convert(lit(None).cast("string"), type_name).alias(name)
        )
        for name, type_name in CURRENT_HOURS_TYPES.items()
        if name != drop_column
    ]
    return hours_df.select("file_name", "load_run", *columns)


def load_inferred_feed(
    spark: SparkSession, landing_dir: str, pattern: str, feed_dir: str
) -> DataFrame:
    """Infer a feed's column types from all its values, write ``schema`` and ``table``, and return the schema."""
    records = read_records(spark, landing_dir, pattern, trim_header=False)
    schema_df = write_table(infer_types(records), f"{feed_dir}/schema")
    storable_columns = (
        schema_df.where("fits_storage")
        .orderBy(desc("value_count"), "column_name")
        .collect()
    )
    write_table(
        parse_by_header(
            records, {row.column_name: row.inferred_type for row in storable_columns}
        ),
        f"{feed_dir}/table",
    )
    return schema_df.drop("fits_storage")


def landing_schema_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Mapping[str, str] = SCHEMALESS_FEEDS,
) -> DataFrame:
    """Infer the column types of each schemaless feed, and write the feed with those types."""
    folder = resolve_output_folder(spark, "landing_schema_inference", output_dir)

    def load_feed(feed: str) -> DataFrame:
        landing_dir = restore_files(
            read_archived_files(spark, data_dir, feeds[feed]),
            f"{folder}/{feed}/landing",
        )
        return load_inferred_feed(spark, landing_dir, feeds[feed], f"{folder}/{feed}")

    return union_with_label(
        dict(
            zip(
                feeds,
                run_concurrently((partial(load_feed, feed) for feed in feeds), spark),
                strict=True,
            )
        ),
        "feed",
    )
