"""Predict when claims will be paid in full.

``last_payment_gap`` leaks the label on settled claims and is null or incomplete on open claims, so test errors
are optimistic for models that use it. Use ``exclude_features`` to drop it, or :func:`payment_days_at_filing`,
which uses only features available at filing time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, floor, lit

from caretally.functions import all_not_null
from caretally.functions.numeric import finite_or_null
from caretally.functions.temporal import week_start
from caretally.ml.regression import (
    ModelSpec,
    Regressor,
    boosted_trees,
    mean_absolute_error,
    random_forest,
)
from caretally.ml.split import is_test_row, train_test_label
from caretally.operators.joins import join_aggregate
from caretally.operators.quantiles import column_medians
from caretally.operators.sets import union_with_label
from caretally.plans.claims.columns import (
    outstanding_balance,
    is_open,
    read_typed_claims,
)
from caretally.plans.forecasting.features import (
    BASIC_FEATURES,
    FULL_FEATURES,
    LABEL,
    with_basic_features,
    with_full_features,
)
from caretally.runtime.parallelism import run_concurrently, repartition_if_small
from caretally.runtime.workspace import stage

log = logging.getLogger(__name__)

FILING_TIME_FEATURES = (
    "charge",
    "units",
    "filed_delay",
    "batch_delay",
    "primary_carrier",
    "secondary_carrier",
    "claim_class",
    "provider_category",
)

FOREST = random_forest()
BOOSTED_TREES = boosted_trees()


@dataclass(frozen=True)
class PaymentModel:
    """Predicts days to full payment. With no training data, ``regressor`` is None and scoring returns no rows."""

    features: Sequence[str]
    regressor: Regressor | None

    @classmethod
    def train(
        cls, claims: DataFrame, features: Sequence[str], learner: ModelSpec
    ) -> PaymentModel:
        """Fit a model on the complete claims in the training split."""
        train_df = drop_incomplete_claims(claims, features).where(
            ~is_test_row("claim_id")
        )
        return cls(
            features, Regressor.fit(train_df, "claim_id", features, LABEL, learner)
        )

    def score(self, claims: DataFrame) -> DataFrame:
        """Add ``predicted_days`` and ``predicted_paid_date``. The date uses the prediction floored to whole days."""
        if self.regressor:
            scored = self.regressor.predict(
                _infinities_to_null(claims, self.features), "predicted_days"
            )
        else:
            scored = claims.where(lit(False)).withColumn("predicted_days", lit(0.0))
        whole_days = floor("predicted_days").cast("int")
        return scored.withColumn(
            "predicted_paid_date", date_add("service_date", whole_days)
        )

    def held_out_error(self, claims: DataFrame) -> float | None:
        """Return the mean absolute error in days on the complete claims in the test split, or None if there are none."""
        test_df = drop_incomplete_claims(claims, self.features).where(
            is_test_row("claim_id")
        )
        mae = (
            self.score(test_df)
            .agg(mean_absolute_error(LABEL, "predicted_days"))
            .first()[0]
        )
        log.info("Mean absolute error on held-out claims: %s days", mae)
        return mae


def materialize_features(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the claim ID, service date, label and given columns for reuse in training, testing and scoring."""
    return repartition_if_small(
        stage(
            claims.select(*dict.fromkeys(["claim_id", "service_date", LABEL, *columns]))
        )
    )


def drop_incomplete_claims(claims: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep only claims with a non-null label and a finite value for every numeric feature."""
    return claims.where(
        all_not_null(
            LABEL, *map(finite_or_null, _get_numeric_features(claims, features))
        )
    )


def payment_date_forest(
    spark: SparkSession,
    data_dir: str,
    extra_features: Sequence[str] = (),
    exclude_features: Sequence[str] = (),
    learner: ModelSpec = FOREST,
) -> DataFrame:
    """Train a random forest on settled claims, and predict when each unlabeled claim will be paid in full.

    ``extra_features`` lists additional numeric or string claim columns to use as features.
    """
    features = _select_features([*BASIC_FEATURES, *extra_features], exclude_features)
    claims = materialize_features(
        with_basic_features(read_typed_claims(spark, data_dir)), ["account", *features]
    )
    return _forecast(
        PaymentModel.train(claims, features, learner), claims, col(LABEL).isNull()
    )


def payment_date_boosted(
    spark: SparkSession,
    data_dir: str,
    exclude_features: Sequence[str] = (),
    learner: ModelSpec = BOOSTED_TREES,
) -> DataFrame:
    """Train boosted trees on the full feature set, and predict when each open claim will be paid in full."""
    features = _select_features(FULL_FEATURES, exclude_features)
    claims = materialize_features(
        with_full_features(read_typed_claims(spark, data_dir)),
        ["account", "paid_date", *features],
    )
    return _forecast(PaymentModel.train(claims, features, learner), claims, is_open())


def expected_cash_by_week(
    spark: SparkSession,
    data_dir: str,
    exclude_features: Sequence[str] = (),
    learner: ModelSpec = BOOSTED_TREES,
) -> DataFrame:
    """Sum open balances by carrier and predicted payment week, using the boosted tree model.

    Claims without a service date are grouped under a null week, so each carrier's full balance is included.
    """
    features = _select_features(FULL_FEATURES, exclude_features)
    features_df = with_full_features(read_typed_claims(spark, data_dir)).withColumn(
        "balance", outstanding_balance()
    )
    claims = materialize_features(
        features_df, ["primary_carrier", "paid_date", "balance", *features]
    )
    forecast = PaymentModel.train(claims, features, learner).score(
        claims.where(is_open())
    )
    return forecast.groupBy(
        "primary_carrier", week_start("predicted_paid_date").alias("week_start")
    ).agg(count("*").alias("claim_count"), F.sum("balance").alias("expected_cash"))


def payment_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest, boosted trees and a median baseline on the same test set."""
    # The two models define three features differently, so prefix the forest's columns to avoid name collisions.
    rename_map = {name: f"basic_{name}" for name in BASIC_FEATURES}
    forest_features = list(rename_map.values())
    all_features = [*rename_map.values(), *FULL_FEATURES]
    features_df = with_full_features(
        with_basic_features(read_typed_claims(spark, data_dir)).withColumnsRenamed(
            rename_map
        )
    )
    complete_claims = drop_incomplete_claims(
        materialize_features(features_df, all_features), all_features
    )
    test_df = complete_claims.where(is_test_row("claim_id"))
    train_df = complete_claims.where(~is_test_row("claim_id"))

    fit_tasks = [
        partial(PaymentModel.train, complete_claims, forest_features, FOREST),
        partial(PaymentModel.train, complete_claims, FULL_FEATURES, BOOSTED_TREES),
        partial(column_medians, train_df, [LABEL]),
    ]
    forest, boosted, medians = run_concurrently(fit_tasks, spark)
    predictions = {
        "forest": forest.score(test_df),
        "boosted": boosted.score(test_df),
        "median": test_df.withColumn(
            "predicted_days", lit(medians[LABEL]).cast("double")
        ),
    }
    output_cols = ["claim_id", col(LABEL).alias("actual_days"), "predicted_days"]
    scored = stage(
        union_with_label(
            {name: df.select(*output_cols) for name, df in predictions.items()},
            "model_name",
        )
    )
    mae_by_model = scored.groupBy("model_name").agg(
        mean_absolute_error("actual_days", "predicted_days").alias("mae")
    )
    return join_aggregate(scored, mae_by_model, ["model_name"])


def payment_days_at_filing(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FILING_TIME_FEATURES,
    learner: ModelSpec = FOREST,
) -> DataFrame:
    """Predict days to full payment for both training and test claims, using only features available at filing time."""
    claims = drop_incomplete_claims(
        materialize_features(
            with_basic_features(read_typed_claims(spark, data_dir)), features
        ),
        features,
    )
    model = PaymentModel.train(claims, features, learner)
    return model.score(claims).select(
        "claim_id",
        train_test_label("claim_id").alias("subset"),
        col(LABEL).alias("actual_days"),
        "predicted_days",
    )


def _forecast(model: PaymentModel, claims: DataFrame, predicate: Column) -> DataFrame:
    test_mae = lit(model.held_out_error(claims)).cast("double").alias("test_mae")
    return model.score(claims.where(predicate)).select(
        "claim_id",
        "account",
        "service_date",
        "predicted_days",
        "predicted_paid_date",
        test_mae,
    )


def _select_features(features: Sequence[str], excluded: Sequence[str]) -> list[str]:
    if unknown := sorted(set(excluded) - set(features)):
        raise ValueError(
            f"Cannot exclude {unknown}; the features are {list(features)}."
        )
    return [name for name in dict.fromkeys(features) if name not in excluded]


def _get_numeric_features(claims: DataFrame, features: Sequence[str]) -> list[str]:
    dtypes = dict(claims.dtypes)
    return [name for name in features if dtypes[name] != "string"]


def _infinities_to_null(claims: DataFrame, features: Sequence[str]) -> DataFrame:
    return claims.withColumns(
        {name: finite_or_null(name) for name in _get_numeric_features(claims, features)}
    )
