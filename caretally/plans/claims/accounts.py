"""Patient account jobs. The data can be skewed: one account, such as an employer's, may hold a large share of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, datediff, lit, when

from caretally.functions import all_not_null
from caretally.functions.numeric import sum_money
from caretally.operators.joins import skew_join, materialize_if_large
from caretally.operators.quantified import holds_for_all, holds_for_any, group_summary
from caretally.operators.windows import SplitWindow, lag, last_value, lead, nth_value
from caretally.plans.claims.columns import read_typed_claims
from caretally.plans.payments.messages import read_messages
from caretally.runtime.parallelism import repartition_if_small
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.incremental import SurrogateKeyRegistry
from caretally.sources.tables import read_table

FIRST_ACCOUNT_KEY = 100


def account_visit_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its account's previous and next visits and first, second and last procedure codes."""
    claims = read_typed_claims(spark, data_dir).select(
        "claim_id", "account", "service_date", "cpt_code"
    )
    visits = materialize_if_large(claims.where(all_not_null("account", "service_date")))
    history = SplitWindow.over(
        visits, ["account"], ["service_date", "claim_id"]
    ).navigate(
        previous_claim_id=lag("claim_id"),
        previous_date=lag("service_date"),
        next_claim_id=lead("claim_id"),
        first_code=nth_value("cpt_code", 1),
        second_code=nth_value("cpt_code", 2),
        last_code=last_value("cpt_code"),
    )
    return history.result().select(
        "claim_id",
        "account",
        "service_date",
        "previous_claim_id",
        "next_claim_id",
        datediff("service_date", "previous_date").alias("days_since_previous"),
        "first_code",
        "second_code",
        "last_code",
    )


def claims_account_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to every carrier that has paid on its account, with the carrier's total for that account."""
    carrier_totals = (
        read_messages(spark, data_dir, "account", "carrier", "amount")
        .groupBy("account", "carrier")
        .agg(
            count("*").alias("message_count"), sum_money("amount").alias("carrier_paid")
        )
    )
    claims = repartition_if_small(
        read_table(spark, data_dir, "claims").select(
            "claim_id", "account", "primary_carrier"
        )
    )
    is_primary = (col("carrier") == col("primary_carrier")).eqNullSafe(True)
    return skew_join(claims, carrier_totals, ["account"]).select(
        "claim_id",
        "carrier",
        "account",
        "message_count",
        "carrier_paid",
        is_primary.alias("is_primary"),
    )


def claim_payer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether any or all of each claim's payments came from its primary carrier, or from another carrier.

    Comparisons with a null carrier follow SQL three-valued logic. With no payments, "any" is false and "all" is true.
    Messages are pre-aggregated per carrier before the join, so a claim with many payments is not a hot key.
    """
    messages = read_messages(spark, data_dir, "claim_id", "carrier").where(
        all_not_null("claim_id")
    )
    payer_counts = messages.groupBy("claim_id", "carrier").count()
    claims = read_table(spark, data_dir, "claims").select("claim_id", "primary_carrier")
    payer_summary = (
        claims.join(payer_counts, "claim_id", "left")
        .groupBy(*claims.columns)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("message_count"),
            when(count("count") > 0, group_summary("carrier")).alias("payers"),
            bool_or(col("carrier") == col("primary_carrier")).alias("primary_paid"),
        )
    )
    flag_columns = [
        predicate(
            "primary_carrier", comparison, "payers", is_member="primary_paid"
        ).alias(f"{quantifier}_{payer}")
        for quantifier, predicate in (("any", holds_for_any), ("all", holds_for_all))
        for payer, comparison in (("primary", "="), ("other", "<>"))
    ]
    return payer_summary.select(*claims.columns, "message_count", *flag_columns)


def account_surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign sequential surrogate keys, stable across loads, to accounts from the case log and then from claims."""
    folder = resolve_output_folder(spark, "account_surrogate_keys", output_dir)
    registry = SurrogateKeyRegistry(
        spark, f"{folder}/accounts", "account", "account_key", start=FIRST_ACCOUNT_KEY
    )
    registry.register(read_table(spark, data_dir, "patient_cases").select("patient"))
    registry.register(read_table(spark, data_dir, "claims").select("account"))
    return registry.read()
