"""Aggregate hours worked by person, site and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    grouping_id,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.arrays import sorted_distinct
from caretally.functions.numeric import nan_to_null
from caretally.functions.temporal import month_key
from caretally.functions.text import equals_code
from caretally.operators.joins import skew_join
from caretally.sources.tables import read_table

ON_CALL_CODE = "CALL"

# Output column for each pay code that is pivoted separately.
PIVOT_COLUMNS = {
    "REGULAR": "regular_hours",
    "CALL": "call_hours",
    "CALL BACK": "call_back_hours",
    "HOLIDAY": "holiday_hours",
}

PERSON_KEYS = ("first_name", "last_name")
PERSON_MONTH_KEYS = (*PERSON_KEYS, "month")


def reported_hours() -> Column:
    """Return a payroll line's hours, or null if unknown. On-call time is not clocked, so it uses scheduled hours."""
    is_on_call = equals_code("pay_code", ON_CALL_CODE)
    return nan_to_null(
        when(is_on_call, col("scheduled_hours")).otherwise(col("hours_rounded"))
    )


def with_effective_hours(pay_hours: DataFrame) -> DataFrame:
    """Add ``month`` and ``hours`` to each payroll line, where ``hours`` is :func:`reported_hours` or 0 if null."""
    return pay_hours.withColumns(
        {
            "month": month_key("period_start"),
            "hours": coalesce(reported_hours(), lit(0.0)),
        }
    )


def location_hours(
    pay_hours: DataFrame, person_keys: Sequence[str] = PERSON_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate effective hours and any ``extra_aggs`` by person, month and site, excluding lines with a null key."""
    lines = with_effective_hours(pay_hours.where(all_not_null("period_start"))).where(
        all_not_null(*person_keys, "location_id")
    )
    return lines.groupBy(*person_keys, "month", "location_id").agg(
        F.sum("hours").alias("location_hours"), *extra_aggs
    )


def hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours by market, site and month, with a subtotal at each level and a grand total.

    ``rolled_up`` is the number of aggregated levels, which distinguishes a subtotal from a null in the data.
    """
    lines = with_effective_hours(read_table(spark, data_dir, "pay_hours"))
    site_months = lines.groupBy("location_id", "month").agg(
        count("*").alias("lines"), F.sum("hours").alias("hours")
    )
    markets = read_table(spark, data_dir, "facilities").select("location_id", "market")
    levels = ["market", "location_id", "month"]
    totals = (
        skew_join(site_months, markets, ["location_id"], "left")
        .rollup(*levels)
        .agg(
            bit_count(grouping_id()).alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            F.sum("hours").alias("total_hours"),
        )
    )
    return totals.select("rolled_up", *levels, "line_count", "total_hours")


def hours_pay_code_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot payroll lines to one row per person and month, with an hours column for each main pay code.

    All other codes are summed into ``other_hours``, and a cell with no matching lines is null. Conditional
    aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    normalized_code = upper("pay_code")
    conditions = {
        column: normalized_code == pay_code
        for pay_code, column in PIVOT_COLUMNS.items()
    }
    conditions["other_hours"] = normalized_code.isNull() | ~normalized_code.isin(
        list(PIVOT_COLUMNS)
    )
    return (
        _read_person_month_lines(spark, data_dir)
        .groupBy(*PERSON_MONTH_KEYS)
        .agg(
            *(
                F.sum(when(condition, col("hours"))).alias(column)
                for column, condition in conditions.items()
            )
        )
    )


def staff_location_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each person-month's sites, as a string ordered by period and as a set, along with all its pay codes.

    Duplicate lines are counted before ``collect_list`` and expanded only in the output row, so the aggregation
    buffer is bounded by the distinct periods, sites and codes rather than by the number of lines.
    """
    line_columns = ["period_start", "location_id", "pay_code"]
    line_counts = (
        _read_person_month_lines(spark, data_dir)
        .groupBy(*PERSON_MONTH_KEYS, *line_columns)
        .count()
    )
    person_months = line_counts.groupBy(*PERSON_MONTH_KEYS).agg(
        sort_array(collect_list(struct(*line_columns, "count"))).alias("lines")
    )

    def expand_values(field: str) -> Column:
        non_null_entries = F.filter("lines", lambda entry: entry[field].isNotNull())
        return flatten(
            transform(
                non_null_entries,
                lambda entry: array_repeat(entry[field], entry["count"].cast("int")),
            )
        )

    site_set = sorted_distinct(array_compact("lines.location_id"))
    return person_months.select(
        *PERSON_MONTH_KEYS,
        when(size(site_set) > 0, array_join(expand_values("location_id"), ",")).alias(
            "site_text"
        ),
        site_set.alias("site_set"),
        sort_array(expand_values("pay_code")).alias("pay_codes"),
    )


def _read_person_month_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "pay_hours").where(
        all_not_null(*PERSON_KEYS, "period_start")
    )
    return with_effective_hours(lines)
