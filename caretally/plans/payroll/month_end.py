"""Month-end payroll close: bonus and award costs, and callback and overtime hours, per location."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caretally.functions.numeric import total
from caretally.functions.temporal import month_key
from caretally.plans.payroll.awards import distribute_awards
from caretally.plans.payroll.bonuses import allocate_bonus, location_shares
from caretally.plans.scheduling.reconciliation import CALLBACK, OVERTIME, label_cases
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.steps import ResumableSteps
from caretally.sources.tables import read_table

_COST_MEASURES = ("hours_bonus", "award_bonus", "callback_hours", "overtime_hours")


def combine_costs(bonuses: DataFrame, awards: DataFrame, cases: DataFrame) -> DataFrame:
    """Sum allocated bonuses, distributed awards and labelled case hours by location and month in a single shuffle."""
    bonus_amount = col("bonus_distributed")
    hours = col("worked_hours")
    work_type = col("work_type")
    cost_dfs = [
        bonuses.select("location_id", "month", bonus_amount.alias("hours_bonus")),
        awards.select("location_id", "month", bonus_amount.alias("award_bonus")),
        cases.select(
            col("facility").alias("location_id"),
            month_key("actual_start").alias("month"),
            when(work_type == CALLBACK, hours).alias("callback_hours"),
            when(work_type == OVERTIME, hours).alias("overtime_hours"),
        ),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), cost_dfs
    )
    return combined_df.groupBy("location_id", "month").agg(
        *(total(name).alias(name) for name in _COST_MEASURES)
    )


def location_monthly_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the month-end report of both bonus schemes and callback and overtime hours per location.

    The three intermediate results are persisted alongside the report, so an interrupted run resumes after
    its last completed step.
    """
    folder = resolve_output_folder(spark, "location_monthly_cost", output_dir)
    steps = ResumableSteps(
        spark,
        folder,
        ["bonus_allocation", "award_distribution", "case_labels", "monthly_cost"],
    )

    def load(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    bonuses = steps.store(
        "bonus_allocation",
        allocate_bonus(location_shares(load("pay_hours")), load("staff_bonus")),
    )
    awards = steps.store(
        "award_distribution",
        distribute_awards(load("pay_hours"), load("facility_bonus")),
    )
    cases = steps.store(
        "case_labels", label_cases(load("patient_cases"), load("shifts"))
    )
    return steps.store("monthly_cost", combine_costs(bonuses, awards, cases))
