"""Label and feature engineering for predicting days to full payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, log1p, try_divide

from caretally.functions.numeric import count_true, nan_to_null
from caretally.ml.encoding import Vocabulary
from caretally.plans.claims.columns import (
    PAYMENT_COLUMNS,
    days_after_service,
    read_typed_claims,
)

LABEL = "days_to_paid_in_full"

BASIC_FEATURES = (
    "filed_delay",
    "batch_delay",
    "last_payment_gap",
    "partial_payment_ratio",
    "balance_remaining",
    "payment_count",
    "has_secondary",
)
AMOUNT_FEATURES = (
    "charge",
    "expected",
    "allowed",
    "units",
    "charge_per_unit",
    "insurance_expected_ratio",
    "primary_allowed_ratio",
    "log_charge",
    "log_units",
)
CATEGORICAL_COLUMNS = (
    "cpt_code",
    "primary_carrier",
    "secondary_carrier",
    "claim_class",
    "provider",
    "referrer",
    "location_id",
    "provider_category",
)
FULL_FEATURES = (
    *BASIC_FEATURES,
    *AMOUNT_FEATURES,
    *(f"{name}_enc" for name in CATEGORICAL_COLUMNS),
)

# Placeholder for null categories. Spreadsheet exports use the same string for missing values.
MISSING_CATEGORY = "nan"


def with_basic_features(claims: DataFrame) -> DataFrame:
    """Add the label and ``BASIC_FEATURES`` to typed claims. Also supports streaming DataFrames."""
    charge = col("charge")
    paid = nan_to_null("total_payments")
    return claims.withColumns(
        {
            LABEL: days_after_service("paid_date"),
            "filed_delay": days_after_service("filed_date"),
            "batch_delay": days_after_service("batch_date"),
            "last_payment_gap": days_after_service("last_payment_date"),
            "partial_payment_ratio": try_divide(paid, charge),
            "balance_remaining": charge - paid,
            "payment_count": count_true(
                amount > 0 for amount in _nan_to_null_columns(PAYMENT_COLUMNS[:3])
            ),
            "has_secondary": col("secondary_code").isNotNull().cast("int"),
        }
    )


def with_full_features(claims: DataFrame) -> DataFrame:
    """Add the label and ``FULL_FEATURES`` to typed claims. Categorical encodings are fitted on the entire input.

    Three basic features are redefined: ``last_payment_gap`` is the days from the last payment to full payment,
    ``balance_remaining`` is the recorded amount due, and ``payment_count`` includes refunds and the latest payment.
    """
    charge, units = col("charge"), col("units")
    due_patient, due_insurance = _nan_to_null_columns(["due_patient", "due_insurance"])
    encoded = Vocabulary.fit(claims, CATEGORICAL_COLUMNS, MISSING_CATEGORY).encode(
        claims, "claim_id"
    )
    return with_basic_features(encoded).withColumns(
        {
            "last_payment_gap": datediff("paid_date", "last_payment_date"),
            "balance_remaining": due_patient + due_insurance,
            "payment_count": count_true(
                amount != 0 for amount in _nan_to_null_columns(PAYMENT_COLUMNS)
            ),
            "charge_per_unit": try_divide(charge, units + 1),
            "insurance_expected_ratio": try_divide("expected", charge + 1),
            "primary_allowed_ratio": try_divide("allowed", charge + 1),
            "log_charge": log1p(charge),
            "log_units": log1p(units),
        }
    )


def claim_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and the random forest's seven delay and balance features for every claim."""
    return with_basic_features(read_typed_claims(spark, data_dir)).select(
        "claim_id", LABEL, *BASIC_FEATURES
    )


def claim_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and the boosted tree model's 24 features for every claim."""
    return with_full_features(read_typed_claims(spark, data_dir)).select(
        "claim_id", LABEL, *FULL_FEATURES
    )


def _nan_to_null_columns(columns: Sequence[str]) -> list[Column]:
    return [nan_to_null(name) for name in columns]
