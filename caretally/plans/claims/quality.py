"""Data quality checks and profiling for the claims extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.profiling import (
    profile_columns,
    summary_statistics,
    value_counts,
)
from caretally.operators.quality import (
    ForeignKeyRule,
    RowRule,
    Rule,
    UniqueRule,
    check_rules,
    raise_on_failed_rules,
)
from caretally.plans.claims.columns import PAYMENT_COLUMNS, read_typed_claims
from caretally.sources.numbered import VersionedTable
from caretally.sources.parquet import write_table
from caretally.sources.tables import read_table

KEY_COLUMNS = ("account", "cpt_code", "primary_carrier", "claim_class", "location_id")
AMOUNT_COLUMNS = ("total_payments", "due_patient", "due_insurance", *PAYMENT_COLUMNS)

# Rules are evaluated after the claims' date and numeric columns have been cast.
BILLING_RULES = (
    RowRule("account_null", "claims", "account IS NULL"),
    RowRule("service_date_invalid", "claims", "service_date IS NULL"),
    RowRule("charge_invalid", "claims", "charge IS NULL"),
    RowRule("charge_not_positive", "claims", "charge <= 0"),
    RowRule("paid_before_service", "claims", "paid_date < service_date"),
    UniqueRule("duplicate_service", "claims", ("account", "service_date", "cpt_code")),
    ForeignKeyRule(
        "unknown_location", "claims", "location_id", "facilities", "location_id"
    ),
    ForeignKeyRule("unknown_code", "claims", "cpt_code", "fee_schedule", "cpt_code"),
    ForeignKeyRule(
        "orphan_payment", "payment_events", "claim_id", "claims", "claim_id"
    ),
)


def claims_quality_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = BILLING_RULES,
    block_on_failure: bool = True,
) -> DataFrame:
    """Count null, uniqueness, foreign key and business rule violations in the billing data.

    If ``output_dir`` is set, write the report and publish the typed claims there. If a rule fails and
    ``block_on_failure`` is set, raise :class:`DataQualityError` instead of publishing, keeping the previous version.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("facilities", "fee_schedule", "payment_events")
    }
    tables["claims"] = read_typed_claims(spark, data_dir)
    report = check_rules(tables, rules)
    if output_dir:
        report = write_table(report, f"{output_dir}/quality_report")
        if block_on_failure:
            raise_on_failed_rules(report)
        VersionedTable(spark, f"{output_dir}/claims").publish(tables["claims"])
    return report


def claims_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of every column in the raw claims extract."""
    return profile_columns(read_table(spark, data_dir, "claims"))


def claims_summary_stats(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each claim amount column."""
    return summary_statistics(read_table(spark, data_dir, "claims"), columns)


def claims_value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Count occurrences of each value in the key columns to reveal hot keys and inconsistent spellings."""
    return value_counts(read_table(spark, data_dir, "claims"), columns)
