"""Case log audits: invalid records, unbilled cases and facilities with no activity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, count, explode

from caretally.functions.numeric import total
from caretally.functions.temporal import minute_of_day, month_key, parse_date
from caretally.functions.text import parse_two_word_name
from caretally.operators.joins import skew_join
from caretally.operators.quality import split_rejects
from caretally.operators.quantified import flag_matches
from caretally.operators.sets import union_with_label
from caretally.runtime.parallelism import run_concurrently
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.parquet import write_table
from caretally.sources.tables import read_table

MAX_CASE_HOURS = 24


def validate_cases(
    cases: DataFrame, facilities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split cases into valid and rejected records, listing every failed check in ``reasons``."""
    facility_ids = facilities.select(col("location_id").alias("facility"))
    hours = col("worked_hours")
    reject_conditions = {
        "no_service_date": col("service_date").isNull(),
        "unknown_facility": ~col("site_known"),
        "bad_provider": parse_two_word_name("provider").isNull(),
        "bad_time": minute_of_day("start_time").isNull()
        | minute_of_day("end_time").isNull(),
        "bad_hours": hours.isNull()
        | hours.isNaN()
        | (hours <= 0)
        | (hours > MAX_CASE_HOURS),
    }
    valid, rejected = split_rejects(
        flag_matches(cases, facility_ids, ["facility"], "site_known"), reject_conditions
    )
    return valid.select(*cases.columns), rejected.select(*cases.columns, "reasons")


def cases_error_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid cases to ``clean_cases`` and invalid ones, with all rejection reasons, to ``rejected_cases``."""
    folder = resolve_output_folder(spark, "cases_error_routing", output_dir)
    splits = validate_cases(
        read_table(spark, data_dir, "patient_cases"),
        read_table(spark, data_dir, "facilities"),
    )
    paths = (f"{folder}/clean_cases", f"{folder}/rejected_cases")
    valid, rejected = run_concurrently(
        (partial(write_table, *args) for args in zip(splits, paths, strict=True)), spark
    )
    routed = union_with_label(
        {"clean": valid.withColumn("reasons", array()), "rejected": rejected}, "route"
    )
    return routed.select("case_id", "route", "reasons")


def unbilled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with no claim for the same patient and service date, and flag whether the patient was ever billed."""
    case_columns = ["case_id", "patient", "service_date", "facility", "worked_hours"]
    cases = read_table(spark, data_dir, "patient_cases").select(*case_columns)
    billed = read_table(spark, data_dir, "claims").select(
        col("account").alias("patient"),
        parse_date("service_date").alias("service_date"),
    )
    unbilled = skew_join(
        cases, billed.distinct(), ["patient", "service_date"], "left_anti"
    )
    flagged = flag_matches(
        unbilled, billed, ["patient"], "account_known", sample_from=cases
    )
    return flagged.select(*case_columns, "account_known")


def facility_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case volume for every facility and every month present in the case log, filling gaps with zeros.

    The number of distinct months is small, so they are collected into an array and exploded for each facility.
    """
    cases = read_table(spark, data_dir, "patient_cases").withColumn(
        "month", month_key("service_date")
    )
    volume = cases.groupBy(col("facility").alias("location_id"), "month").agg(
        count("*").alias("case_count"), total("worked_hours").alias("total_hours")
    )
    facilities = read_table(spark, data_dir, "facilities").withColumn(
        "months", cases.agg(collect_set("month")).scalar()
    )
    facility_months = facilities.select(
        "location_id", explode("months").alias("month"), "facility_name"
    )
    return facility_months.join(volume, ["location_id", "month"], "left").fillna(0)
