"""Allocate awards to sites: in full if the award specifies a facility, otherwise split equally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from caretally.functions import all_not_null
from caretally.functions.numeric import nan_to_null, fill_zero, round_half_even, total
from caretally.functions.temporal import month_key
from caretally.functions.text import full_name, strip
from caretally.operators.joins import skew_join
from caretally.operators.quantified import flag_matches
from caretally.operators.sets import union_with_label
from caretally.plans.payroll.hours import location_hours
from caretally.sources.tables import read_table

# Values of the allocation_method column.
EXACT_MATCH = "Exact Facility Match"
EQUAL_SPLIT = "Equal Distribution (Facility=null)"

_PERSON_MONTH_KEYS = ["full_name", "month"]
_AWARD_SITE_KEYS = [*_PERSON_MONTH_KEYS, "facility"]
_AWARD_TYPE_KEYS = [*_PERSON_MONTH_KEYS, "bonus_type"]
_PAYOUT_COLUMNS = [
    *_PERSON_MONTH_KEYS,
    "location_id",
    "facility",
    "bonus_type",
    "location_hours",
    "total_amount",
]


def distribute_awards(
    pay_hours: DataFrame, facility_bonus: DataFrame, *, split_each_award: bool = False
) -> DataFrame:
    """Allocate awards to sites, returning one row per award and paying site.

    An award with a facility is allocated to that site if the person worked there that month. An award with a null
    facility is split across the person's sites that have no facility-specific award that month. By default the
    divisor is the number of award-site rows across all such awards of the same type, so two awards each pay out
    half and an award with a null type pays null. Set ``split_each_award`` to pay every award in full instead.
    """
    awards = _prepare_awards(facility_bonus).withColumn(
        "total_amount", nan_to_null("total_amount")
    )
    sites = _aggregate_site_hours(pay_hours)
    return _allocate_to_matching_site(awards, sites).unionByName(
        _split_over_other_sites(awards, sites, split_each_award)
    )


def find_unallocated(pay_hours: DataFrame, facility_bonus: DataFrame) -> DataFrame:
    """Return the awards that :func:`distribute_awards` does not allocate to any site, each with a ``reason``."""
    awards = _prepare_awards(facility_bonus)
    sites = _aggregate_site_hours(pay_hours)
    allocatable_keys = sites.select(
        *_PERSON_MONTH_KEYS, col("location_id").alias("facility")
    ).unionByName(
        _sites_without_awards(sites, awards).select(*_PERSON_MONTH_KEYS),
        allowMissingColumns=True,
    )
    unallocated = skew_join(
        awards, allocatable_keys, _AWARD_SITE_KEYS, "left_anti", null_safe=True
    )
    reason = (
        when(col("full_name").isNull() | col("effective_date").isNull(), "incomplete")
        .when(~col("has_hours"), "no_hours")
        .when(col("facility").isNotNull(), "site_not_worked")
        .otherwise("no_site_left")
    )
    flagged = flag_matches(
        unallocated, sites, _PERSON_MONTH_KEYS, "has_hours", sample_from=awards
    )
    return flagged.select(*facility_bonus.columns, reason.alias("reason"))


def facility_bonus_distribution(
    spark: SparkSession, data_dir: str, split_each_award: bool = False
) -> DataFrame:
    """Allocate each award to its specified facility, or split it equally across the person's other sites that month."""
    payouts = distribute_awards(
        read_table(spark, data_dir, "pay_hours"),
        read_table(spark, data_dir, "facility_bonus"),
        split_each_award=split_each_award,
    )
    # The partition id salts the sort key, so large numbers of identical awards are spread across tasks.
    tie_breakers = ["bonus_type", "total_amount", spark_partition_id()]
    return payouts.orderBy(
        "full_name", "month", "allocation_method", "location_id", *tie_breakers
    )


def unallocated_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the awards not allocated to any site, with the reason, so that none is silently dropped."""
    return find_unallocated(
        read_table(spark, data_dir, "pay_hours"),
        read_table(spark, data_dir, "facility_bonus"),
    )


def award_reconciliation(
    spark: SparkSession, data_dir: str, split_each_award: bool = False
) -> DataFrame:
    """Reconcile awarded, distributed and unallocated amounts by month and bonus type.

    ``shortfall`` is the amount left unpaid because of shared divisors and rounding.
    """
    pay_hours = read_table(spark, data_dir, "pay_hours")
    awards = read_table(spark, data_dir, "facility_bonus")
    payouts = distribute_awards(pay_hours, awards, split_each_award=split_each_award)
    month = month_key("effective_date").alias("month")
    amount = col("total_amount").alias("amount")
    measures = {
        "awarded": awards.select(month, "bonus_type", amount),
        "distributed": payouts.select(
            "month", "bonus_type", col("bonus_distributed").alias("amount")
        ),
        "unallocated": find_unallocated(pay_hours, awards).select(
            month, "bonus_type", amount
        ),
    }
    totals = (
        union_with_label(measures, "figure")
        .groupBy("month", "bonus_type")
        .pivot("figure", list(measures))
        .agg(total("amount"))
    )
    rounded = totals.withColumns(
        {name: F.round(fill_zero(name), 2) for name in measures}
    )
    return rounded.withColumn(
        "shortfall",
        F.round(col("awarded") - col("distributed") - col("unallocated"), 2),
    )


def _allocate_to_matching_site(awards: DataFrame, sites: DataFrame) -> DataFrame:
    sites_by_facility = sites.withColumn("facility", col("location_id"))
    matched = skew_join(
        awards.where(all_not_null("facility")), sites_by_facility, _AWARD_SITE_KEYS
    )
    return _select_payouts(matched, col("total_amount"), EXACT_MATCH)


def _split_over_other_sites(
    awards: DataFrame, sites: DataFrame, split_each_award: bool
) -> DataFrame:
    """Split null-facility awards equally. The default divisor is site count times award count, avoiding a window over awards."""
    null_facility_awards = awards.where(col("facility").isNull())
    eligible_sites = _sites_without_awards(sites, awards).withColumn(
        "parts", count("*").over(Window.partitionBy(*_PERSON_MONTH_KEYS))
    )
    if split_each_award:
        award_sites = skew_join(
            null_facility_awards, eligible_sites, _PERSON_MONTH_KEYS
        )
    else:
        divisor = when(all_not_null("bonus_type"), col("parts") * col("count"))
        sites_by_type = eligible_sites.join(
            null_facility_awards.groupBy(*_AWARD_TYPE_KEYS).count(), _PERSON_MONTH_KEYS
        ).withColumn("parts", divisor)
        award_sites = skew_join(
            null_facility_awards,
            sites_by_type.drop("count"),
            _AWARD_TYPE_KEYS,
            null_safe=True,
        )
    return _select_payouts(
        award_sites, round_half_even(col("total_amount") / col("parts")), EQUAL_SPLIT
    )


def _select_payouts(award_sites: DataFrame, amount: Column, method: str) -> DataFrame:
    return award_sites.select(
        *_PAYOUT_COLUMNS,
        amount.alias("bonus_distributed"),
        lit(method).alias("allocation_method"),
    )


def _prepare_awards(facility_bonus: DataFrame) -> DataFrame:
    return facility_bonus.withColumns(
        {"full_name": strip("full_name"), "month": month_key("effective_date")}
    )


def _aggregate_site_hours(pay_hours: DataFrame) -> DataFrame:
    return location_hours(pay_hours.withColumn("full_name", full_name()), ["full_name"])


def _sites_without_awards(sites: DataFrame, awards: DataFrame) -> DataFrame:
    awarded_sites = awards.select(
        *_PERSON_MONTH_KEYS, col("facility").alias("location_id")
    ).distinct()
    return sites.join(awarded_sites, awarded_sites.columns, "left_anti")
