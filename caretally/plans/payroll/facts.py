"""Build the payroll fact table, enriching each line with its point-in-time staff id, department and title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    last,
    lit,
    struct,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.temporal import month_key
from caretally.functions.text import full_name
from caretally.operators.joins import join_aggregate
from caretally.plans.payroll.hours import reported_hours
from caretally.plans.staff.changes import STAFF_CHANGE_LOG
from caretally.runtime.workspace import resolve_output_folder, stage
from caretally.sources.parquet import write_partitioned, write_table
from caretally.sources.tables import read_table

MATCHED = "matched"

_PERSON_DAY_KEYS = ["full_name", "period_start"]
_VERSION_COLUMNS = ["version_no", "department", "job_title"]


def match_payroll_to_staff(
    pay_hours: DataFrame, staff: DataFrame, history: DataFrame
) -> DataFrame:
    """Add ``staff_id``, the staff ``history`` version as of ``period_start``, and a ``status`` to each payroll line.

    Payroll lines identify people by name only. The status is the first of incomplete, unknown_person, ambiguous
    (several people share the name) and not_employed that applies, otherwise matched.
    """
    name = full_name().alias("full_name")
    lines = pay_hours.select(
        name, "period_start", "location_id", "pay_code", reported_hours().alias("hours")
    )
    unique_staff_id = when(count("*") == 1, F.min("staff_id")).alias("staff_id")
    staff_by_name = stage(
        staff.groupBy(name).agg(lit(True).alias("is_known"), unique_staff_id)
    )
    person_days = (
        lines.select(*_PERSON_DAY_KEYS)
        .where(all_not_null(*_PERSON_DAY_KEYS))
        .distinct()
    )
    lookup = _lookup_versions_as_of(person_days, staff_by_name, history).join(
        staff_by_name, "full_name"
    )

    status = (
        when(~all_not_null(*_PERSON_DAY_KEYS), "incomplete")
        .when(col("is_known").isNull(), "unknown_person")
        .when(col("staff_id").isNull(), "ambiguous")
        .when(col("version_no").isNull(), "not_employed")
        .otherwise(MATCHED)
    )
    # Add a row with a null period_start for each name, so that undated lines still match in the null-safe join.
    lookup = lookup.unionByName(
        staff_by_name.where(all_not_null("full_name")), allowMissingColumns=True
    )
    joined = join_aggregate(lines, lookup, _PERSON_DAY_KEYS, "left", null_safe=True)
    return joined.select(
        *lines.columns, "staff_id", *_VERSION_COLUMNS, status.alias("status")
    )


def payroll_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payroll lines into ``payroll_facts`` with their point-in-time staff id, department and title.

    Unmatched lines are also written to ``unmatched_lines``. A rerun overwrites both tables, so it picks up
    late-arriving staff changes.
    """
    folder = resolve_output_folder(spark, "payroll_fact_load", output_dir)
    staff = read_table(spark, data_dir, "staff")
    history = STAFF_CHANGE_LOG.history(
        staff, read_table(spark, data_dir, "staff_changes")
    )
    lines = match_payroll_to_staff(
        read_table(spark, data_dir, "pay_hours"), staff, history
    )
    lines_with_month = lines.withColumn("month", month_key("period_start"))
    facts = write_partitioned(
        lines_with_month, f"{folder}/payroll_facts", "month", "full_name"
    ).drop("month")
    write_table(facts.where(col("status") != MATCHED), f"{folder}/unmatched_lines")
    return facts


def _lookup_versions_as_of(
    person_days: DataFrame, staff_by_name: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the staff version in effect at the start of the day for each name and date.

    This as-of join unions versions and lookup dates, then forward-fills the version per name. Versions that span no
    midnight are dropped, so window partition size is bounded by the number of days, however often a record changes.
    """
    start_date = _ceil_to_day("valid_from")
    end_date = _ceil_to_day("valid_to")
    version = struct(*_VERSION_COLUMNS, end_date.alias("end")).alias("version")
    daily_history = history.where(coalesce(start_date < end_date, lit(True)))
    versions = daily_history.join(staff_by_name, "staff_id").select(
        "full_name", start_date.alias("period_start"), version
    )

    is_lookup_row = col("version").isNull()
    window = Window.partitionBy("full_name").orderBy("period_start", is_lookup_row)
    latest_version = last("version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lookup_rows = (
        versions.unionByName(person_days, allowMissingColumns=True)
        .withColumn("latest", latest_version)
        .where(is_lookup_row)
    )
    is_effective = coalesce(col("period_start") < col("latest.end"), lit(True))
    return lookup_rows.select(
        *_PERSON_DAY_KEYS,
        *(
            when(is_effective, col("latest")[name]).alias(name)
            for name in _VERSION_COLUMNS
        ),
    )


def _ceil_to_day(timestamp_column: str) -> Column:
    """Round a timestamp up to a date; a timestamp at exactly midnight keeps its date."""
    day = col(timestamp_column).cast("date")
    return when(
        day.cast("timestamp_ntz") < col(timestamp_column), date_add(day, 1)
    ).otherwise(day)
