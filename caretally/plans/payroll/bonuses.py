"""Allocate each person's bonus to the sites they worked at, in proportion to hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    nullif,
    pmod,
    rint,
    row_number,
    sequence,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from caretally.functions.numeric import MONEY_TOTAL, nan_to_null, round_half_even
from caretally.functions.text import is_in_ignore_case
from caretally.operators.joins import skew_join, materialize_if_large
from caretally.operators.windows import SplitWindow
from caretally.plans.payroll.hours import PERSON_KEYS, PERSON_MONTH_KEYS, location_hours
from caretally.runtime.workspace import resolve_output_folder, stage
from caretally.sources.csv_files import write_csv
from caretally.sources.tables import read_table

# Pay codes that do not represent hours worked at a site. Matched case-insensitively.
EXCLUDED_PAY_CODES = ("bonus", "call back", "expenses")

_INTEGRAL_DECIMAL_TYPE = "decimal(22,0)"


def location_shares(
    pay_hours: DataFrame, excluded_codes: Sequence[str] = EXCLUDED_PAY_CODES
) -> DataFrame:
    """Return each site's hours and percentage of the person-month total; the percentage is null if the total is zero.

    Hours are pre-aggregated, so each window partition has one row per site regardless of the number of payroll lines.
    """
    sites = location_hours(
        pay_hours.where(~is_in_ignore_case("pay_code", excluded_codes))
    )
    totals = sites.withColumn(
        "total_hours",
        F.sum("location_hours").over(Window.partitionBy(*PERSON_MONTH_KEYS)),
    )
    percentage = try_divide("location_hours", "total_hours") * 100
    return totals.withColumn("location_percentage", round_half_even(percentage))


def allocate_bonus(
    shares: DataFrame, staff_bonus: DataFrame, join_keys: Sequence[str] = PERSON_KEYS
) -> DataFrame:
    """Allocate each bonus across the person's :func:`location_shares` rows; the amount is null if there is no bonus.

    Amounts use the rounded percentage shown in the contribution report, so their sum can differ from the bonus
    by a few cents. The full bonus is allocated in every month worked, unless ``staff_bonus`` has a ``month``
    column that is included in ``join_keys``.
    """
    bonuses = staff_bonus.select(*join_keys, nan_to_null("bonus").alias("bonus"))
    joined = skew_join(shares, bonuses, join_keys, "left", many_to_many=True)
    allocated_amount = round_half_even(col("bonus") * col("location_percentage") / 100)
    return joined.select(
        *shares.columns, "bonus", allocated_amount.alias("bonus_distributed")
    )


def allocate_by_largest_remainder(
    pay_hours: DataFrame,
    staff_bonus: DataFrame,
    excluded_codes: Sequence[str] = EXCLUDED_PAY_CODES,
) -> DataFrame:
    """Allocate each bonus across each month's sites by the largest remainder method, so the amounts sum to the bonus.

    Sites are weighted by hours, in integer hundredths. Each gets the floor of its exact quota, and leftover cents go
    to the largest remainders, with ties broken by ``location_id``. The amount is null if a month's hours sum to 0.
    """
    weight = try_sum(_to_hundredths("hours")).alias("weight")
    sites = location_hours(
        pay_hours.where(~is_in_ignore_case("pay_code", excluded_codes)),
        PERSON_KEYS,
        weight,
    )
    weighted_sites = sites.withColumn(
        "whole",
        nullif(F.sum("weight").over(Window.partitionBy(*PERSON_MONTH_KEYS)), lit(0)),
    )
    joined = skew_join(
        materialize_if_large(weighted_sites),
        _rank_bonuses(staff_bonus),
        PERSON_KEYS,
        many_to_many=True,
    )

    divisor = F.abs("whole")
    signed_weight = when(col("whole") < 0, -col("weight")).otherwise(col("weight"))
    dividend = try_multiply("cents", signed_weight)
    quotas = joined.withColumn("remainder", pmod(dividend, divisor))
    quotas = quotas.withColumn(
        "quota",
        try_divide(dividend - col("remainder"), divisor).try_cast(
            _INTEGRAL_DECIMAL_TYPE
        ),
    )
    bonus_window = Window.partitionBy(*PERSON_MONTH_KEYS, "bonus_no")
    remainder_rank = row_number().over(
        bonus_window.orderBy(desc("remainder"), "location_id")
    )
    allocated_cents = col("quota") + (
        remainder_rank <= col("cents") - F.sum("quota").over(bonus_window)
    ).cast("int")
    cents_by_column = {"bonus": col("cents"), "bonus_distributed": allocated_cents}
    amounts = [
        (cents / 100).try_cast(MONEY_TOTAL).alias(name)
        for name, cents in cents_by_column.items()
    ]
    return quotas.select(
        *PERSON_KEYS, "bonus_no", "month", "location_id", "location_hours", *amounts
    )


def bonus_allocation_to_the_cent(
    spark: SparkSession,
    data_dir: str,
    excluded_codes: Sequence[str] = EXCLUDED_PAY_CODES,
) -> DataFrame:
    """Allocate each bonus across the sites worked each month, so that each month's amounts sum exactly to the bonus."""
    pay_hours = read_table(spark, data_dir, "pay_hours")
    staff_bonus = read_table(spark, data_dir, "staff_bonus")
    return allocate_by_largest_remainder(pay_hours, staff_bonus, excluded_codes)


def location_contribution(
    spark: SparkSession,
    data_dir: str,
    excluded_codes: Sequence[str] = EXCLUDED_PAY_CODES,
) -> DataFrame:
    """Return each site's hours and percentage of the person-month total, including for people with no bonus."""
    return location_shares(read_table(spark, data_dir, "pay_hours"), excluded_codes)


def bonus_allocation_by_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_codes: Sequence[str] = EXCLUDED_PAY_CODES,
) -> DataFrame:
    """Allocate each person's bonus across the sites they worked at each month, in proportion to hours.

    The site shares are also exported as CSV to ``contribution_report``.
    """
    folder = resolve_output_folder(spark, "bonus_allocation_by_hours", output_dir)
    shares = stage(
        location_shares(read_table(spark, data_dir, "pay_hours"), excluded_codes)
    )
    write_csv(shares, f"{folder}/contribution_report")
    return allocate_bonus(shares, read_table(spark, data_dir, "staff_bonus"))


def _to_hundredths(column: str) -> Column:
    return rint(col(column) * 100).try_cast(_INTEGRAL_DECIMAL_TYPE)


def _rank_bonuses(staff_bonus: DataFrame) -> DataFrame:
    """Convert bonuses to ``cents`` and assign each person's ``bonus_no`` by ascending amount. Ties get consecutive numbers."""
    valid_bonuses = staff_bonus.dropna(subset=[*PERSON_KEYS, "bonus"])
    amount_counts = stage(
        valid_bonuses.groupBy(
            *PERSON_KEYS, _to_hundredths("bonus").alias("cents")
        ).count()
    )
    running_counts = (
        SplitWindow.over(amount_counts, PERSON_KEYS, ["cents"])
        .running_sum("last_no", "count")
        .result()
    )
    bonus_numbers = sequence(col("last_no") - col("count") + 1, "last_no").cast(
        "array<int>"
    )
    return stage(
        running_counts.select(
            *PERSON_KEYS, "cents", explode(bonus_numbers).alias("bonus_no")
        )
    )
