"""Revenue by carrier and by procedure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from caretally.functions.numeric import nan_to_null, total
from caretally.operators.cube import cube_with_distinct
from caretally.operators.joins import (
    natural_join_keys,
    skew_join,
    materialize_if_large,
    join_aggregate,
)
from caretally.operators.ranking import top_n_per_group
from caretally.operators.windows import SplitWindow, ntile
from caretally.plans.claims.columns import PAYMENT_COLUMNS, read_typed_claims
from caretally.sources.tables import read_table

CUBE_DIMENSIONS = ("primary_carrier", "claim_class", "provider_category")


def claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join claims to facilities, then left join the fee schedule. Unmatched procedures have null details."""
    claims = read_table(spark, data_dir, "claims").select(
        "claim_id", "location_id", "cpt_code", "total_payments"
    )
    facilities = read_table(spark, data_dir, "facilities")
    procedures = read_table(spark, data_dir, "fee_schedule")
    with_facility = skew_join(claims, facilities, natural_join_keys(claims, facilities))
    enriched = skew_join(
        with_facility, procedures, ["cpt_code"], "left", sample_from=claims
    )
    return enriched.select(
        "claim_id",
        "location_id",
        "facility_name",
        "market",
        *procedures.columns,
        "total_payments",
    )


def claim_payments_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each claim's four payment columns into rows, dropping missing amounts."""
    unpivoted = read_table(spark, data_dir, "claims").unpivot(
        ["claim_id", "account"], PAYMENT_COLUMNS, "slot", "amount"
    )
    return unpivoted.dropna(subset="amount").select(
        "claim_id", "slot", "account", "amount"
    )


def carrier_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and payment statistics per carrier and claim class, for groups with more than one claim."""
    paid = nan_to_null("total_payments")
    due = nan_to_null("due_insurance")
    stats = (
        read_table(spark, data_dir, "claims")
        .groupBy("primary_carrier", "claim_class")
        .agg(
            F.count("*").alias("claim_count"),
            F.count("secondary_code").alias("secondary_count"),
            count_if(due > 0).alias("owing_count"),
            total(when(due > 0, due)).alias("owed"),
            F.min(paid).alias("min_payment"),
            F.max(paid).alias("max_payment"),
            avg(paid).alias("mean_payment"),
            stddev_samp(paid).alias("std_payment"),
        )
    )
    return stats.where(col("claim_count") > 1)


def claims_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of claim counts, distinct accounts and payments by carrier, claim class and provider category.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with carrier as the most significant bit.
    """
    account_totals = (
        read_table(spark, data_dir, "claims")
        .groupBy(*CUBE_DIMENSIONS, "account")
        .agg(
            F.count("*").alias("claim_count"), total("total_payments").alias("payments")
        )
    )
    cube = cube_with_distinct(
        account_totals, CUBE_DIMENSIONS, "account", ["claim_count", "payments"]
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "claim_count", "account_count", "payments"
    )


def claim_payment_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row number, rank and dense rank by amount paid, per carrier and overall, plus the carrier quartile.

    Avoids sorting the largest carrier or the whole table in a single task.
    """
    claims = read_table(spark, data_dir, "claims").withColumn(
        "total_payments", nan_to_null("total_payments")
    )
    payments = materialize_if_large(
        claims.select("claim_id", "primary_carrier", "total_payments")
    )
    order_by = ["total_payments", "claim_id"]
    carrier_cols = ["carrier_position", "carrier_rank", "carrier_dense"]
    overall_cols = ["overall_position", "overall_rank", "overall_dense"]
    by_carrier = (
        SplitWindow.over(payments, ["primary_carrier"], order_by)
        .ranks(*carrier_cols, total="carrier_claims")
        .result()
    )
    ranked = (
        SplitWindow.over(payments, [], order_by, extend=by_carrier)
        .ranks(*overall_cols)
        .result()
    )
    quartile = ntile("carrier_position", "carrier_claims", 4).alias("carrier_quartile")
    return ranked.select(*payments.columns, *carrier_cols, quartile, *overall_cols)


def fee_schedule_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billing counts and the charge-to-list-price ratio per procedure, including procedures never billed.

    Claims are pre-aggregated by procedure so that common procedures do not skew the join.
    """
    procedures = read_table(spark, data_dir, "fee_schedule")
    billing_stats = (
        read_typed_claims(spark, data_dir)
        .groupBy("cpt_code")
        .agg(
            F.count("*").alias("claim_count"),
            count_distinct("account").alias("account_count"),
            F.max("service_date").alias("last_service_date"),
            avg("charge").alias("mean_charge"),
        )
    )
    utilization = billing_stats.join(procedures, "cpt_code", "right").fillna(
        0, ["claim_count", "account_count"]
    )
    charge_to_list = try_divide("mean_charge", "list_price").alias("charge_to_list")
    return utilization.select(
        *procedures.columns, *billing_stats.columns[1:], charge_to_list
    )


def top_charge_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims with the highest charge in each procedure category, including ties."""
    claims = read_typed_claims(spark, data_dir).select("claim_id", "cpt_code", "charge")
    categories = read_table(spark, data_dir, "fee_schedule").select(
        "cpt_code", "category"
    )
    max_by_code = claims.groupBy("cpt_code").agg(F.max("charge").alias("charge"))
    max_by_category = (
        max_by_code.join(categories, "cpt_code")
        .groupBy("category")
        .agg(F.max("charge").alias("charge"))
    )
    top_claims = join_aggregate(
        claims, categories.join(max_by_category, "category"), ["cpt_code", "charge"]
    )
    return top_claims.select("claim_id", "category", "cpt_code", "charge")


def top_procedures_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top N procedures by mean revenue in each category, breaking ties by the lower CPT code.

    Amounts are summed exactly as decimals. Values that overflow the decimal type are too large for a double to
    represent cents, and are summed separately.
    """
    revenue = col("total_payments").try_cast("decimal(18,2)")
    count = col("claim_count")
    totals_by_code = (
        read_table(spark, data_dir, "claims")
        .dropna(subset="total_payments")
        .groupBy("cpt_code")
        .agg(
            F.count("*").alias("claim_count"),
            coalesce(F.sum(revenue), lit(0)).alias("revenue"),
            total(when(revenue.isNull(), col("total_payments"))).alias("outsized"),
        )
    )
    procedures = totals_by_code.join(
        read_table(spark, data_dir, "fee_schedule"), "cpt_code"
    )
    exact_key = _mean_sort_key(col("revenue"), count)
    approx_key = exact_key["cents"].cast("double") / 100 + col("outsized") / count
    mean_revenue = ((col("revenue").cast("double") + col("outsized")) / count).alias(
        "mean_revenue"
    )
    ranked = top_n_per_group(
        procedures,
        ["category"],
        [approx_key.desc(), exact_key.desc(), "cpt_code"],
        top_n,
        place="place",
    )
    return ranked.select(
        "cpt_code", "category", "place", "procedure_name", "claim_count", mean_revenue
    )


def _mean_sort_key(amount: Column, count: Column) -> Column:
    """Build a sort key for a mean amount: a struct of whole cents and the fractional cent to 25 decimal places.

    Floating-point rounding can make equal means differ or unequal means tie. This key avoids both for up to a
    trillion rows per group.
    """
    cents = (amount * 100).cast("decimal(30,0)")
    count = count.cast("decimal(13,0)")
    remainder = pmod(cents, count)
    return struct(
        ((cents - remainder) / count).alias("cents"),
        remainder.cast("decimal(25,12)") / count,
    )
