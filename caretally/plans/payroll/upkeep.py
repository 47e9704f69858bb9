"""Maintenance jobs that correct and load the stored payroll tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from caretally.functions.numeric import total
from caretally.functions.temporal import is_before
from caretally.functions.text import is_in_ignore_case
from caretally.operators.changes import delete_where, update_where
from caretally.operators.cleaning import blanks_to_null, count_duplicates
from caretally.operators.quantified import flag_matches
from caretally.operators.sets import union_with_label
from caretally.runtime.parallelism import run_concurrently
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.csv_files import read_csv, write_csv
from caretally.sources.maintenance import try_write
from caretally.sources.numbered import VersionedTable
from caretally.sources.parquet import read_with_same_schema, write_table
from caretally.sources.tables import SCHEMAS, read_table

CALL_BACK = "Call Back"
CALL_BACK_SPELLINGS = ("callback", "call back")
WRITE_MODES = ("append", "overwrite", "ignore", "error")


def correct_pay_hours(pay_hours: DataFrame, facilities: DataFrame) -> DataFrame:
    """Delete expense rows and rows with an unknown location, and normalize the callback pay code."""
    flagged_df = flag_matches(pay_hours, facilities, ["location_id"], "site_known")
    is_unknown_location = col("location_id").isNotNull() & ~col("site_known")
    valid_df = delete_where(
        flagged_df, is_in_ignore_case("pay_code", ["expenses"]) | is_unknown_location
    ).select(*pay_hours.columns)
    return update_where(
        valid_df,
        is_in_ignore_case("pay_code", CALL_BACK_SPELLINGS),
        {"pay_code": lit(CALL_BACK)},
    )


def hours_update_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections to the stored payroll table and publish the result as a new version.

    The table is initialized from ``pay_hours`` if no version exists yet. ``was_updated`` flags the updated rows.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, 'hours_update_delete', output_dir)}/pay_hours",
    )
    current_df = table.read_or_start(read_table(spark, data_dir, "pay_hours"))
    return table.publish(
        correct_pay_hours(current_df, read_table(spark, data_dir, "facilities"))
    )


def deduplicate_hours_export(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a payroll CSV export and write it as CSV, with each row's occurrence count in ``copies``."""
    output_path = f"{resolve_output_folder(spark, 'deduplicate_hours_export', output_dir)}/distinct_hours"
    deduplicated_df = count_duplicates(
        blanks_to_null(read_csv(spark, export_dir, SCHEMAS["pay_hours"]))
    )
    write_csv(deduplicated_df, output_path)
    return read_csv(spark, output_path, deduplicated_df.schema)


def awards_write_modes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Report the result of each write mode on a folder that already contains the awards before ``cutoff``.

    The remaining awards are written as a second batch, once per mode. A rejected write is reported in
    ``failed`` instead of raising an exception.
    """
    folder = resolve_output_folder(spark, "awards_write_modes", output_dir)
    awards = read_table(spark, data_dir, "facility_bonus")
    is_first_batch = is_before("effective_date", cutoff)

    def run_write_mode(mode: str) -> DataFrame:
        output_path = f"{folder}/{mode}"
        write_table(awards.where(is_first_batch), output_path)
        succeeded = try_write(awards.where(~is_first_batch), output_path, mode)
        return read_with_same_schema(awards, output_path).agg(
            count_if(is_first_batch).alias("first_rows"),
            count_if(~is_first_batch).alias("second_rows"),
            total("total_amount").alias("amount"),
            lit(not succeeded).alias("failed"),
        )

    results = run_concurrently(
        (partial(run_write_mode, mode) for mode in WRITE_MODES), spark
    )
    return union_with_label(dict(zip(WRITE_MODES, results, strict=True)), "write_mode")
