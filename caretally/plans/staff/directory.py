"""Staff directory: display names, languages and site clearances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    trim,
)

from caretally.functions import arrays
from caretally.functions.text import strip, to_lower, to_upper
from caretally.operators.joins import skew_join
from caretally.sources.tables import read_table


def staff_directory_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's sort name, four-letter badge code, caption and contact struct."""
    first_name = strip("first_name")
    last_name = strip("last_name")
    title, location = (
        coalesce(column, lit("?")) for column in ("job_title", "location_id")
    )
    return read_table(spark, data_dir, "staff").select(
        "staff_id",
        concat(to_upper(last_name), lit(", "), first_name).alias("sort_name"),
        to_upper(concat(first_name.substr(1, 2), last_name.substr(1, 2))).alias(
            "badge"
        ),
        format_string("%s (%s)", title, location).alias("caption"),
        struct(
            to_lower(strip("email")).alias("email"), strip("address.city").alias("city")
        ).alias("contact"),
    )


def staff_credential_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each person's languages and compare their cleared sites with their home site and manager's sites."""
    staff = read_table(spark, data_dir, "staff").select(
        "staff_id",
        "manager_id",
        "location_id",
        "languages",
        arrays.remove_nulls("cleared_sites").alias("sites"),
    )
    managers = staff.select(
        col("staff_id").alias("manager_id"), col("sites").alias("manager_sites")
    )
    manager_sites = arrays.remove_nulls("manager_sites")
    languages = transform(
        arrays.remove_nulls("languages"), lambda language: to_lower(trim(language))
    )
    return skew_join(staff, managers, ["manager_id"], "left").select(
        "staff_id",
        arrays.sorted_distinct(array_remove(languages, "")).alias("language_set"),
        arrays.index_of("sites", "location_id").alias("home_index"),
        arrays.count_occurrences("sites", "location_id").alias("home_count"),
        arrays.move_to_front("sites", "location_id").alias("home_first"),
        arrays.last_element("sites").alias("last_site"),
        arrays.drop_last("sites").alias("other_sites"),
        sort_array(array_intersect("sites", manager_sites)).alias("shared_sites"),
        sort_array(array_union("sites", manager_sites)).alias("combined_sites"),
    )
