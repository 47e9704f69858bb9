"""Streaming prediction of claim payment dates with a pretrained, saved random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from caretally.functions.temporal import parse_date
from caretally.ml.regression import ModelSpec, Regressor
from caretally.plans.claims.columns import (
    DATE_COLUMNS,
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    cast_claims,
)
from caretally.plans.forecasting.features import (
    BASIC_FEATURES,
    LABEL,
    with_basic_features,
)
from caretally.plans.forecasting.payment_dates import (
    FOREST,
    PaymentModel,
    materialize_features,
)
from caretally.runtime.filesystem import is_write_complete
from caretally.runtime.literals import literal_table
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.parquet import write_table
from caretally.sources.tables import read_table
from caretally.streaming.replay import DEFAULT_NUM_BATCHES, replay
from caretally.streaming.sinks import start_append_sink

_SCORING_INPUT_COLUMNS = (
    "claim_id",
    *DATE_COLUMNS,
    *NUMERIC_COLUMNS,
    *PAYMENT_COLUMNS,
    "total_payments",
    "secondary_code",
)
_PREDICTION_SCHEMA = "claim_id bigint, service_date date, predicted_days double, batch_days double, predicted_paid_date date"


def score_unsettled_claims(model: PaymentModel, claims_df: DataFrame) -> DataFrame:
    """Score the raw claims, batch or streaming, whose label (days to full payment) is null."""
    unsettled_df = with_basic_features(cast_claims(claims_df)).where(
        col(LABEL).isNull()
    )
    return model.score(unsettled_df).select(
        "claim_id", "service_date", "predicted_days", "predicted_paid_date"
    )


def start_scoring(
    claims_df: DataFrame,
    model_dir: str,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of raw claims with a saved model and append the results to ``predictions``."""
    model = PaymentModel(BASIC_FEATURES, Regressor.load(model_dir))
    return start_append_sink(
        score_unsettled_claims(model, claims_df),
        f"{folder}/predictions",
        f"{folder}/checkpoint",
        trigger_interval,
    )


def stream_claim_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = DEFAULT_NUM_BATCHES,
    learner: ModelSpec = FOREST,
) -> DataFrame:
    """Train and save the model, then reload it to score claims as they are replayed in ``batch_date`` order.

    ``batch_days`` holds the original in-memory model's predictions, as a baseline for validating the reloaded one.
    A resumed run does not retrain the model or score a claim twice.
    """
    folder = resolve_output_folder(spark, "stream_claim_scoring", output_dir)
    model_dir = f"{folder}/model"
    baseline_dir = f"{folder}/batch_predictions"
    claims_df = read_table(spark, data_dir, "claims").select(*_SCORING_INPUT_COLUMNS)
    empty_result_df = literal_table(spark, [], _PREDICTION_SCHEMA)
    if not is_write_complete(spark, baseline_dir):
        features_df = materialize_features(
            with_basic_features(cast_claims(claims_df)), BASIC_FEATURES
        )
        model = PaymentModel.train(features_df, BASIC_FEATURES, learner)
        if model.regressor is None:
            return empty_result_df
        model.regressor.save(model_dir)
        baseline_df = score_unsettled_claims(model, claims_df).select(
            "claim_id", col("predicted_days").alias("batch_days")
        )
        write_table(baseline_df, baseline_dir)

    replay_df = claims_df.withColumn("batched_on", parse_date("batch_date"))
    replay(
        replay_df,
        "batched_on",
        f"{folder}/inbox",
        lambda stream_df: start_scoring(stream_df, model_dir, folder),
        waves,
    )
    scored_df = spark.read.parquet(f"{folder}/predictions").join(
        spark.read.parquet(baseline_dir), "claim_id", "left"
    )
    return scored_df.select(*empty_result_df.columns)
