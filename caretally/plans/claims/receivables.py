"""Accounts receivable reports: outstanding balances and carrier payment times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, lit, when

from caretally.functions import all_not_null
from caretally.functions.numeric import nan_to_null
from caretally.operators.joins import join_aggregate
from caretally.operators.quantiles import medians, numeric_values
from caretally.operators.ranking import head_and_tail
from caretally.plans.claims.columns import (
    outstanding_balance,
    days_after_service,
    is_open,
    read_typed_claims,
)
from caretally.sources.tables import read_table


class AgingBucket(NamedTuple):
    """An inclusive range of ages in days; ``last_day`` is None if it has no upper bound."""

    label: str
    first_day: int
    last_day: int | None


AGING_BUCKETS = (
    AgingBucket("0-30", 0, 30),
    AgingBucket("31-60", 31, 60),
    AgingBucket("61-90", 61, 90),
    AgingBucket("91-180", 91, 180),
    AgingBucket("181+", 181, None),
)
UNKNOWN_BUCKET = "unknown"


def assign_aging_bucket(age: Column, buckets: Sequence[AgingBucket]) -> Column:
    """Return the label of the first bucket that contains ``age``.

    Using a column expression avoids a range join and prevents overlapping buckets from double-counting a claim.
    """
    labels = [
        when(age >= low if high is None else age.between(low, high), label)
        for label, low, high in buckets
    ]
    return coalesce(*labels, lit(UNKNOWN_BUCKET))


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = "2024-12-31",
    buckets: Sequence[AgingBucket] = AGING_BUCKETS,
) -> DataFrame:
    """Aggregate open balances by carrier and aging bucket, based on the days from service to ``as_of``."""
    age = datediff(lit(as_of).cast("date"), "service_date")
    claims = read_typed_claims(spark, data_dir).where(is_open()).withColumn("age", age)
    return claims.groupBy(
        "primary_carrier", assign_aging_bucket(col("age"), buckets).alias("band")
    ).agg(
        count("*").alias("claim_count"), F.sum(outstanding_balance()).alias("balance")
    )


def claims_balance_extremes(
    spark: SparkSession, data_dir: str, head: int = 10, tail: int = 5
) -> DataFrame:
    """Return the top and bottom claims, sorted by insurer balance and then patient balance, both descending."""
    amount_columns = ("due_insurance", "due_patient")
    claims = read_table(spark, data_dir, "claims").select(
        "claim_id",
        "account",
        *(nan_to_null(name).alias(name) for name in amount_columns),
    )
    sort_keys = [
        key for name in amount_columns for key in (col(name).isNull(), -col(name))
    ]
    extremes = head_and_tail(claims, [*sort_keys, col("claim_id")], head, tail)
    return extremes.select("side", "claim_id", "place", "account", *amount_columns)


def carrier_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each open claim with settled claims for the same carrier pair, using a null-safe join."""
    claims = read_typed_claims(spark, data_dir)
    join_keys = ["primary_carrier", "secondary_carrier"]
    peer_stats = (
        claims.where(~is_open())
        .groupBy(*join_keys)
        .agg(
            count("*").alias("peer_count"),
            avg(nan_to_null("total_payments")).alias("peer_mean_payments"),
        )
    )
    open_claims = claims.where(is_open()).select("claim_id", *join_keys)
    return join_aggregate(
        open_claims, peer_stats, join_keys, "left", null_safe=True
    ).fillna({"peer_count": 0})


def days_to_pay_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's exact median days to full payment and median amount paid, over its settled claims."""
    claims = read_typed_claims(spark, data_dir).withColumn(
        "days", days_after_service("paid_date")
    )
    unpivoted = numeric_values(
        claims.where(all_not_null("days")),
        ["days", "total_payments"],
        keep=["primary_carrier"],
    )
    is_days_metric = col("column_name") == "days"
    return (
        medians(unpivoted, ["primary_carrier", "column_name"], "value")
        .groupBy("primary_carrier")
        .agg(
            F.max(when(is_days_metric, col("value_count"))).alias("claim_count"),
            F.max(when(is_days_metric, col("median"))).alias("median_days"),
            F.max(when(~is_days_metric, col("median"))).alias("median_payment"),
        )
    )
