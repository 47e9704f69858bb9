"""Model preprocessing steps for claims. Scalers, encoders and imputers are fitted on settled claims only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from caretally.functions import all_not_null
from caretally.functions.numeric import count_true, nan_to_null
from caretally.ml.encoding import Vocabulary
from caretally.ml.regression import UNKNOWN
from caretally.ml.scaling import fit_scaler_stats
from caretally.ml.split import SEED, TEST_FRACTION, train_test_label
from caretally.operators.quantiles import column_medians
from caretally.plans.claims.columns import is_open, read_typed_claims
from caretally.plans.forecasting.features import LABEL, with_basic_features

SCALED_COLUMNS = ("charge", "units", "allowed", "total_payments")
ONE_HOT_COLUMNS = ("claim_class", "primary_carrier", "cpt_code", "provider")
IMPUTED_NUMERIC_COLUMNS = (
    "filed_delay",
    "last_payment_gap",
    "charge",
    "total_payments",
)
IMPUTED_CATEGORICAL_COLUMNS = ("primary_carrier", "claim_class")


def claim_train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign settled claims to a reproducible random train/test split."""
    labeled = with_basic_features(read_typed_claims(spark, data_dir)).where(
        all_not_null(LABEL)
    )
    return labeled.select(
        "claim_id",
        LABEL,
        train_test_label("claim_id", test_fraction, seed).alias("subset"),
    )


def claim_standard_scaling(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SCALED_COLUMNS
) -> DataFrame:
    """Standardize numeric columns for all claims using the mean and standard deviation of settled claims."""
    claims = read_typed_claims(spark, data_dir).withColumns(
        {name: nan_to_null(name) for name in columns}
    )
    scalers = fit_scaler_stats(claims.where(~is_open()), columns)
    scaled_cols = [
        scaler.apply(col(name)).alias(f"{name}_scaled")
        for name, scaler in scalers.items()
    ]
    return claims.select("claim_id", (~is_open()).alias("is_training"), *scaled_cols)


def claim_one_hot_encoding(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ONE_HOT_COLUMNS
) -> DataFrame:
    """One-hot encode each claim's categories as a sparse vector. Values unseen in settled claims encode as zeros."""
    claims = read_typed_claims(spark, data_dir)
    vocabulary = Vocabulary.fit(claims.where(~is_open()), columns, UNKNOWN)
    return vocabulary.one_hot(claims.select("claim_id", *columns), "claim_id").drop(
        *columns
    )


def open_claim_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in open claims: medians of complete settled claims for numbers, ``UNKNOWN`` for strings."""
    claims = with_basic_features(read_typed_claims(spark, data_dir)).withColumns(
        {
            name: nan_to_null(col(name).cast("double"))
            for name in IMPUTED_NUMERIC_COLUMNS
        }
    )
    train_df = claims.where(~is_open()).where(all_not_null(*IMPUTED_NUMERIC_COLUMNS))
    fill_values = column_medians(train_df, IMPUTED_NUMERIC_COLUMNS) | dict.fromkeys(
        IMPUTED_CATEGORICAL_COLUMNS, UNKNOWN
    )
    return claims.where(is_open()).select(
        "claim_id",
        *(
            coalesce(name, lit(fill_value)).alias(name)
            for name, fill_value in fill_values.items()
        ),
        count_true(col(name).isNull() for name in fill_values).alias("missing_count"),
    )
