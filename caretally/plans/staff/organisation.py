"""Reporting hierarchy, team rollups and salary comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count, get, lit, when

from caretally.functions.numeric import MONEY_TOTAL
from caretally.operators.hierarchy import compute_root_paths, aggregate_subtrees
from caretally.operators.joins import join_aggregate
from caretally.operators.quantified import (
    holds_for_all,
    holds_for_any,
    is_in,
    group_summary,
)
from caretally.operators.ranking import nth_distinct_value
from caretally.operators.sets import union_with_label
from caretally.sources.tables import read_table


def staff_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's management chain up to the root of the hierarchy, at any depth.

    ``status`` is ``rooted`` if the root has no manager, ``orphaned`` if the root's manager is not in the staff
    table, and ``loop`` if the chain contains a cycle.
    """
    paths = compute_root_paths(
        read_table(spark, data_dir, "staff"), "staff_id", "manager_id"
    )
    status = (
        when(col("path").isNull(), "loop")
        .when(col("root_parent").isNull(), "rooted")
        .otherwise("orphaned")
    )
    return paths.select(
        "staff_id",
        get("path", 0).alias("root_id"),
        (array_size("path") - 1).alias("depth"),
        col("path").alias("chain"),
        status.alias("status"),
    )


def team_payroll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and salary for each person and their subtree. Staff in or below a cycle are excluded."""
    staff = read_table(spark, data_dir, "staff")
    measures = {
        "team_size": lit(1).cast("long"),
        "team_salary": coalesce("salary", lit(0)).cast(MONEY_TOTAL),
    }
    teams = aggregate_subtrees(
        staff.withColumns(measures), "staff_id", "manager_id", list(measures)
    )
    report_counts = (
        _key_by_manager(staff)
        .groupBy("staff_id")
        .agg(count("*").alias("direct_reports"))
    )
    totals = teams.join(report_counts, "staff_id", "left").fillna({"direct_reports": 0})
    return totals.select("staff_id", "direct_reports", *measures, "levels_below")


def staff_subquery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each person's department and salary with their direct reports'. A null flag means unknown, as in SQL."""
    staff = read_table(spark, data_dir, "staff")
    direct_reports = _key_by_manager(staff)
    team_summaries = direct_reports.groupBy("staff_id").agg(
        group_summary("department").alias("departments"),
        group_summary("salary").alias("salaries"),
    )
    departments = direct_reports.select(
        "staff_id", "department", lit(True).alias("is_shared")
    ).distinct()
    joined_df = staff.join(departments, ["staff_id", "department"], "left").join(
        team_summaries, "staff_id", "left"
    )
    in_departments = is_in("department", "departments", found="is_shared")
    return joined_df.select(
        "staff_id",
        in_departments.alias("in_report_departments"),
        (~in_departments).alias("not_in_report_departments"),
        holds_for_any("salary", ">", "salaries").alias("earns_above_any"),
        holds_for_all("salary", ">", "salaries").alias("earns_above_all"),
    )


def second_highest_salary(
    spark: SparkSession, data_dir: str, position: int = 2
) -> DataFrame:
    """Return staff with the nth highest or nth lowest distinct salary in their department (second by default)."""
    staff = read_table(spark, data_dir, "staff").select(
        "staff_id", "department", "salary"
    )
    nth_salaries = {
        side: nth_distinct_value(
            staff, ["department"], "salary", position, descending=side == "highest"
        )
        for side in ("highest", "lowest")
    }
    matched_df = join_aggregate(
        staff,
        union_with_label(nth_salaries, "side"),
        ["department", "salary"],
        null_safe=True,
    )
    return matched_df.select("side", *staff.columns)


def _key_by_manager(staff: DataFrame) -> DataFrame:
    """Return each person's department and salary, keyed by their manager's ``staff_id``."""
    return staff.select(col("manager_id").alias("staff_id"), "department", "salary")
