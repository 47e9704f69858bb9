"""Reconcile worked cases with scheduled shifts.

Work within one of the provider's shifts at the same facility is paid as Callback, except during bonus shifts,
which are already paid. Work outside a shift is Overtime. Providers are matched by name only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    least,
    lit,
    posexplode_outer,
    struct,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.temporal import combine_date_time, plus_days
from caretally.functions.text import full_name, equals_code, parse_two_word_name
from caretally.operators.intervals import explode_intervals_by_day
from caretally.operators.joins import can_broadcast, skew_join
from caretally.operators.ordered_join import ordered_join
from caretally.runtime.parallelism import repartition_if_small
from caretally.runtime.workspace import stage
from caretally.sources.tables import read_table

CALLBACK, OVERTIME = "Callback", "Overtime"
BONUS_SHIFT_CODE = "BONUS"

_PERSON_SITE_KEYS = ["full_name", "facility"]
_PERSON_SITE_DAY_KEYS = [*_PERSON_SITE_KEYS, "service_date"]
_CASE_COLUMNS = [
    "service_date",
    "patient",
    "actual_start",
    "actual_end",
    "worked_hours",
]
_CASE_LOG_COLUMNS = ["provider_type", "surgeon", "file_name", "page_count", "notes"]
_SHIFT_COLUMNS = [
    "task_name",
    "shift_start_date",
    "shift_start_time",
    "shift_end_date",
    "shift_end_time",
    "scheduled_hours",
    "pay_code",
]
_PAIR_COLUMNS = [
    "case_id",
    "provider_slot",
    "shift_id",
    *_PERSON_SITE_KEYS,
    *_CASE_COLUMNS,
    *_SHIFT_COLUMNS,
]


def explode_case_providers(
    cases: DataFrame, *, roll_overnight: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per case and provider with a parseable name, with start and end timestamps.

    The case log has only one date per case, so an overnight case ends before it starts unless ``roll_overnight``
    moves its end to the next day. ``keep`` lists additional case log columns to include in the output.
    """
    timestamped_df = cases.withColumns(
        {
            "actual_start": combine_date_time("service_date", "start_time"),
            "actual_end": combine_date_time("service_date", "end_time"),
        }
    )
    if roll_overnight:
        start = col("actual_start")
        end = col("actual_end")
        timestamped_df = timestamped_df.withColumn(
            "actual_end", when(end < start, plus_days(end, 1)).otherwise(end)
        )
    provider_names = array(
        parse_two_word_name("provider"), parse_two_word_name("provider_2")
    )
    exploded_df = timestamped_df.select(
        "*", posexplode_outer(provider_names).alias("index", "full_name")
    ).where(all_not_null("full_name"))
    return exploded_df.select(
        "case_id",
        (col("index") + 1).alias("provider_slot"),
        *_PERSON_SITE_KEYS,
        *_CASE_COLUMNS,
        *keep,
    )


def prepare_shifts(shifts: DataFrame) -> DataFrame:
    """Derive ``full_name``, ``facility``, ``shift_start`` and ``shift_end``. Unparseable timestamps become null."""
    return shifts.select(
        "shift_id",
        full_name().alias("full_name"),
        col("location_id").alias("facility"),
        combine_date_time("shift_start_date", "shift_start_time").alias("shift_start"),
        combine_date_time("shift_end_date", "shift_end_time").alias("shift_end"),
        *_SHIFT_COLUMNS,
    )


def label_pairs(
    cases: DataFrame, shifts: DataFrame, *, roll_overnight: bool = False
) -> DataFrame:
    """Label every case-shift pair with the same provider and facility as Callback or Overtime.

    A case within one shift is still Overtime relative to all the others, so the output inherently grows with
    cases times shifts per provider and facility. Use it as an audit trail, and :func:`label_cases` to sum hours.
    """
    provider_cases = explode_case_providers(
        repartition_if_small(cases), roll_overnight=roll_overnight
    )
    return _assign_work_type(
        skew_join(
            provider_cases, prepare_shifts(shifts), _PERSON_SITE_KEYS, many_to_many=True
        )
    )


def find_callback_pairs(
    cases: DataFrame, shifts: DataFrame, *, roll_overnight: bool = False
) -> DataFrame:
    """Return the Callback rows of :func:`label_pairs`, joining each case only to shifts that cover its date."""
    provider_cases = explode_case_providers(cases, roll_overnight=roll_overnight)
    if not can_broadcast(cases):
        provider_cases = cases = stage(provider_cases)
    shift_days = _explode_shifts_by_day(shifts.where(~_is_bonus_shift()), cases)
    pairs = skew_join(
        provider_cases, shift_days, _PERSON_SITE_DAY_KEYS, many_to_many=True
    )
    return pairs.where(_is_within_shift()).select(
        *_PAIR_COLUMNS, lit(CALLBACK).alias("work_type")
    )


def label_cases(cases: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return one row per case and provider: Callback with the earliest containing shift, otherwise Overtime.

    Overnight cases end on the next day. Cases contained only in bonus shifts are dropped.

    This avoids a many-to-many join. Among a day's shifts with the same end time, only the earliest can be
    selected, and a case ends within two days of its service date. Each daily roster array therefore has at most
    two entries per minute of those days, regardless of the number of shifts, and each case is looked up in it.
    """
    max_case_end = plus_days(col("service_date").cast("timestamp_ntz"), 2)
    candidate_shifts = (
        _explode_shifts_by_day(shifts, cases)
        .groupBy(
            *_PERSON_SITE_DAY_KEYS,
            _is_bonus_shift().alias("is_bonus"),
            least("shift_end", max_case_end).alias("end"),
        )
        .agg(F.min(struct("shift_start", "shift_id")).alias("earliest"))
    )
    roster_entry = struct(
        "is_bonus", "earliest.shift_start", "earliest.shift_id", "end"
    )
    rosters = candidate_shifts.groupBy(*_PERSON_SITE_DAY_KEYS).agg(
        collect_list(roster_entry).alias("roster")
    )

    def contains_case(shift: Column) -> Column:
        return (shift["shift_start"] <= col("actual_start")) & (
            col("actual_end") <= shift["end"]
        )

    case_columns = [
        "case_id",
        "provider_slot",
        *_PERSON_SITE_KEYS,
        "actual_start",
        "actual_end",
        "worked_hours",
    ]
    provider_cases = explode_case_providers(cases, roll_overnight=True).where(
        all_not_null("actual_start", "actual_end")
    )
    joined_df = skew_join(
        provider_cases.select(*case_columns, "service_date"),
        rosters,
        _PERSON_SITE_DAY_KEYS,
        "left",
    )
    matched_df = joined_df.withColumn(
        "shift", array_min(F.filter("roster", contains_case))
    )
    work_type = when(col("shift").isNull(), OVERTIME).when(
        ~col("shift.is_bonus"), CALLBACK
    )
    return matched_df.select(
        *case_columns, "shift.shift_id", work_type.alias("work_type")
    ).where(all_not_null("work_type"))


def case_providers(
    spark: SparkSession, data_dir: str, roll_overnight: bool = False
) -> DataFrame:
    """Return one row per case and provider, with a normalized name and start and end timestamps."""
    cases = read_table(spark, data_dir, "patient_cases")
    return explode_case_providers(
        cases, roll_overnight=roll_overnight, keep=_CASE_LOG_COLUMNS
    )


def working_hours_report(
    spark: SparkSession, data_dir: str, roll_overnight: bool = False
) -> DataFrame:
    """Build a sorted Callback and Overtime report of all case-shift pairs with the same provider and facility.

    Rows are sorted by name, date and facility. IDs break ties, so a skewed day can be split across several tasks.
    """
    cases, shifts = _read_cases_and_shifts(spark, data_dir)
    provider_cases = explode_case_providers(cases, roll_overnight=roll_overnight)
    sort_columns = ["full_name", "service_date", "facility", "case_id", "provider_slot"]
    return _assign_work_type(
        ordered_join(
            provider_cases,
            prepare_shifts(shifts),
            _PERSON_SITE_KEYS,
            sort_columns,
            ["shift_id"],
        )
    )


def callback_work(
    spark: SparkSession, data_dir: str, roll_overnight: bool = False
) -> DataFrame:
    """Return the Callback case-shift pairs without computing the much larger set of all pairs."""
    return find_callback_pairs(
        *_read_cases_and_shifts(spark, data_dir), roll_overnight=roll_overnight
    )


def overtime_work(
    spark: SparkSession, data_dir: str, roll_overnight: bool = False
) -> DataFrame:
    """Pair each case with every shift of the same provider and facility that does not contain it, unsorted."""
    pairs = label_pairs(
        *_read_cases_and_shifts(spark, data_dir), roll_overnight=roll_overnight
    )
    return pairs.where(col("work_type") == OVERTIME)


def working_hours_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each provider's case once as Callback or Overtime, so that hours can be summed for payroll."""
    return label_cases(*_read_cases_and_shifts(spark, data_dir))


def _read_cases_and_shifts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "patient_cases"), read_table(
        spark, data_dir, "shifts"
    )


def _assign_work_type(pairs: DataFrame) -> DataFrame:
    work_type = when(~_is_within_shift(), OVERTIME).when(
        _is_within_shift() & ~_is_bonus_shift(), CALLBACK
    )
    return pairs.select(*_PAIR_COLUMNS, work_type.alias("work_type")).where(
        all_not_null("work_type")
    )


def _explode_shifts_by_day(shifts: DataFrame, cases: DataFrame) -> DataFrame:
    """Explode each shift with valid timestamps into one row per ``service_date`` on which it could contain a case."""
    valid_shifts = prepare_shifts(shifts).where(
        all_not_null("shift_start", "shift_end")
    )
    return explode_intervals_by_day(
        valid_shifts, "shift_start_date", "shift_end_date", cases.select("service_date")
    )


def _is_within_shift() -> Column:
    return (col("actual_start") >= col("shift_start")) & (
        col("actual_end") <= col("shift_end")
    )


def _is_bonus_shift() -> Column:
    return equals_code("pay_code", BONUS_SHIFT_CODE)
