"""Shift roster validation and reconciliation against payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.numeric import fill_zero, total
from caretally.functions.temporal import elapsed_periods, month_key
from caretally.functions.text import full_name
from caretally.operators.intervals import explode_intervals_by_day
from caretally.operators.joins import skew_join, materialize_if_large
from caretally.operators.sets import count_occurrences
from caretally.plans.scheduling.reconciliation import prepare_shifts
from caretally.sources.tables import read_table


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping shifts for the same person. Back-to-back shifts do not count as overlapping.

    When two shifts overlap, the later one starts during the earlier one. Each shift is therefore joined only
    to shifts that start on a day it covers, and each pair appears exactly once.
    """
    valid_shifts = prepare_shifts(read_table(spark, data_dir, "shifts")).where(
        col("shift_start") < col("shift_end")
    )
    required_columns = [
        "shift_id",
        "full_name",
        "facility",
        "shift_start",
        "shift_end",
        "shift_start_date",
        "shift_end_date",
    ]
    shifts = materialize_if_large(valid_shifts.select(*required_columns))
    shift_struct = struct("shift_start", "shift_id", "shift_end", "facility")
    start_day = col("shift_start_date").alias("day")
    shift_days = explode_intervals_by_day(
        shifts, "shift_start_date", "shift_end_date", shifts.select(start_day)
    )
    candidate_pairs = skew_join(
        shift_days.select("full_name", "day", shift_struct.alias("earlier")),
        shifts.select("full_name", start_day, shift_struct.alias("later")),
        ["full_name", "day"],
        many_to_many=True,
    )
    earlier, later = col("earlier"), col("later")
    overlap_minutes = elapsed_periods(
        later.shift_start, least(earlier.shift_end, later.shift_end), seconds=60
    )
    return candidate_pairs.where(
        (earlier < later) & (later.shift_start < earlier.shift_end)
    ).select(
        least(earlier.shift_id, later.shift_id).alias("shift_id"),
        greatest(earlier.shift_id, later.shift_id).alias("other_shift_id"),
        "full_name",
        overlap_minutes.alias("overlap_minutes"),
        (earlier.facility == later.facility).eqNullSafe(True).alias("same_site"),
    )


def trailing_week_hours(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """For each shift, compute the person's rolling shift count and hours over the ``days`` days ending on its date.

    Shifts are pre-aggregated to one row per person and day, so the date range bounds each window partition.
    """
    shifts = read_table(spark, data_dir, "shifts").where(
        all_not_null("first_name", "last_name", "shift_start_date")
    )
    shifts = shifts.withColumn("full_name", full_name())
    keys = ["full_name", "shift_start_date"]
    daily_totals = shifts.groupBy(*keys).agg(
        count("*").alias("shifts"), total("scheduled_hours").alias("hours")
    )
    window = (
        Window.partitionBy("full_name")
        .orderBy(unix_date("shift_start_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = daily_totals.select(
        *keys,
        F.sum("shifts").over(window).alias("week_shifts"),
        F.sum("hours").over(window).alias("week_hours"),
    )
    return skew_join(shifts.select("shift_id", *keys), rolling_totals, keys).select(
        "shift_id", *rolling_totals.columns
    )


def scheduled_vs_paid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and paid hours per person, location and month, keeping unmatched rows from both sides."""
    keys = ["full_name", "location_id", "month"]

    def sum_monthly_hours(
        table: str, date_column: str, hours_column: str, output_column: str
    ) -> DataFrame:
        valid_df = read_table(spark, data_dir, table).where(
            all_not_null("first_name", "last_name", "location_id", date_column)
        )
        keyed_df = valid_df.withColumns(
            {"full_name": full_name(), "month": month_key(date_column)}
        )
        return keyed_df.groupBy(*keys).agg(total(hours_column).alias(output_column))

    scheduled_df = sum_monthly_hours(
        "shifts", "shift_start_date", "scheduled_hours", "planned_hours"
    )
    paid_df = sum_monthly_hours(
        "pay_hours", "period_start", "hours_rounded", "paid_hours"
    )
    presence = (
        when(col("paid_hours").isNull(), "shifts_only")
        .when(col("planned_hours").isNull(), "payroll_only")
        .otherwise("both")
    )
    difference = fill_zero("paid_hours") - fill_zero("planned_hours")
    return scheduled_df.join(paid_df, keys, "full").withColumns(
        {"difference": difference, "presence": presence}
    )


def roster_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the person-location pairs in the schedule and in payroll using set operations.

    ``comparison`` identifies the operation: union (either), intersection (both), set difference (only_scheduled,
    only_paid), or multiset difference (surplus_scheduled), for which ``copies`` is the number of excess rows.
    """
    keys = ["first_name", "last_name", "location_id"]
    counts_df = count_occurrences(
        {
            "scheduled": read_table(spark, data_dir, "shifts").select(*keys),
            "paid": read_table(spark, data_dir, "pay_hours").select(*keys),
        }
    )
    scheduled_count = col("scheduled")
    paid_count = col("paid")
    comparison_exprs = {
        "either": lit(True),
        "both": (scheduled_count > 0) & (paid_count > 0),
        "only_scheduled": paid_count == 0,
        "only_paid": scheduled_count == 0,
        "surplus_scheduled": scheduled_count - paid_count,
    }
    wide_df = counts_df.select(
        *keys,
        *(expr.cast("long").alias(name) for name, expr in comparison_exprs.items()),
    )
    comparisons = wide_df.unpivot(keys, list(comparison_exprs), "comparison", "copies")
    return comparisons.where(col("copies") > 0).select("comparison", *keys, "copies")
