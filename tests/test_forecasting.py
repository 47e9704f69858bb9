"""Tests for the forecasting models: holdout accuracy with full-size models, pipeline behavior with small ones."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, month, weekday, when

from caretally import streaming
from caretally.ml.regression import Regressor, boosted_trees, random_forest
from caretally.ml.split import is_test_row
from caretally.plans import forecasting
from caretally.plans.claims.columns import (
    outstanding_balance,
    is_open,
    read_typed_claims,
)
from caretally.plans.forecasting.features import LABEL
from caretally.plans.forecasting.payment_dates import PaymentModel
from caretally.sources.tables import read_table
from tests.support import (
    get_data_file_mtimes,
    collect_sorted_rows,
    get_sample_dir,
    stopping_at,
    write_tables,
)

SMALL_FOREST = random_forest(trees=3, depth=3)
FEW_BOOSTED_TREES = boosted_trees(trees=2, depth=2)


@pytest.mark.model
def test_both_models_beat_median_baseline_on_same_holdout_set(spark):
    scored_pdf = forecasting.payment_model_evaluation(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    by_model = scored_pdf.assign(
        error=(scored_pdf.actual_days - scored_pdf.predicted_days).abs()
    ).groupby("model_name")
    mae_by_model = by_model.error.mean()
    assert by_model.claim_id.agg(frozenset).nunique() == 1
    assert by_model.mae.first().to_dict() == pytest.approx(mae_by_model.to_dict())
    assert mae_by_model["forest"] < 0.5 * mae_by_model["median"]
    assert mae_by_model["boosted"] < 0.75 * mae_by_model["median"]


@pytest.mark.model
def test_filing_time_model_beats_median_baseline(spark):
    scored_pdf = forecasting.payment_days_at_filing(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    train_pdf = scored_pdf[scored_pdf.subset == "train"]
    test_pdf = scored_pdf[scored_pdf.subset == "test"]
    assert scored_pdf.predicted_days.between(
        train_pdf.actual_days.min(), train_pdf.actual_days.max()
    ).all()
    baseline_mae = (test_pdf.actual_days - train_pdf.actual_days.median()).abs().mean()
    assert (
        test_pdf.actual_days - test_pdf.predicted_days
    ).abs().mean() < 0.95 * baseline_mae


def test_train_test_split_is_uniform_and_independent_of_file_layout(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    split_df = forecasting.claim_train_test_split(spark, data_dir)
    read_table(spark, data_dir, "claims").repartition(7).write.parquet(
        str(tmp_path / "claims.parquet")
    )
    assert collect_sorted_rows(
        forecasting.claim_train_test_split(spark, str(tmp_path))
    ) == collect_sorted_rows(split_df)

    claims_df = split_df.join(read_typed_claims(spark, data_dir), "claim_id")
    for group_key in (lit("all"), month("service_date"), col("primary_carrier")):
        group_stats = (
            claims_df.groupBy(group_key)
            .agg(F.count("*"), avg((col("subset") == "test").cast("int")))
            .collect()
        )
        assert all(
            abs(test_fraction - 0.2) <= 2 / math.sqrt(count)
            for _, count, test_fraction in group_stats
            if count >= 100
        )


@pytest.mark.parametrize(
    ("job", "options", "wanted"),
    [
        (
            forecasting.payment_date_forest,
            {"learner": SMALL_FOREST, "extra_features": ["units", "claim_class"]},
            "paid_date IS NULL OR service_date IS NULL",
        ),
        (
            forecasting.payment_date_boosted,
            {"learner": FEW_BOOSTED_TREES, "exclude_features": ["last_payment_gap"]},
            "paid_date IS NULL",
        ),
    ],
)
def test_each_eligible_claim_gets_one_prediction(
    spark, awkward_dir, job, options, wanted
):
    predictions = job(spark, awkward_dir, **options).collect()
    expected = collect_sorted_rows(
        read_typed_claims(spark, awkward_dir).where(wanted),
        "claim_id",
        "account",
        "service_date",
    )
    assert sorted(row[:3] for row in predictions) == expected
    assert len({row.test_mae for row in predictions}) == 1
    for row in predictions:
        whole_days = timedelta(math.floor(row.predicted_days))
        assert row.predicted_paid_date == (
            row.service_date and row.service_date + whole_days
        )


def test_weekly_cash_reconciles_with_open_balances_per_carrier(spark, awkward_dir):
    weekly_df = forecasting.expected_cash_by_week(
        spark, awkward_dir, learner=FEW_BOOSTED_TREES
    )
    assert weekly_df.where(weekday("week_start") != 0).isEmpty()
    undated_count = F.sum(
        when(col("week_start").isNull(), col("claim_count")).otherwise(0)
    )
    actual_df = weekly_df.groupBy("primary_carrier").agg(
        F.sum("claim_count"), undated_count, F.round(F.sum("expected_cash"), 2)
    )
    expected_df = (
        read_typed_claims(spark, awkward_dir)
        .where(is_open())
        .groupBy("primary_carrier")
        .agg(
            F.count("*"),
            count_if(col("service_date").isNull()),
            F.round(F.sum(outstanding_balance()), 2),
        )
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "job",
    [
        forecasting.payment_date_forest,
        forecasting.payment_date_boosted,
        forecasting.payment_model_evaluation,
        forecasting.payment_days_at_filing,
        streaming.stream_claim_scoring,
    ],
)
def test_returns_no_predictions_without_settled_claims(spark, tmp_path, job):
    assert job(
        spark,
        write_tables(tmp_path, claims=[{"claim_id": 1, "service_date": "2024-01-01"}]),
    ).isEmpty()


def test_holdout_claims_do_not_leak_into_training(spark, table):
    claims_df = spark.range(200).select(
        col("id").alias("claim_id"),
        lit(None).cast("date").alias("service_date"),
        (col("id") % 10).alias("x"),
    )
    x_with_outliers = when(is_test_row("claim_id"), 10**6).otherwise(col("x"))
    eval_df = table(
        [(1, None, None), (2, None, 8)], "claim_id bigint, service_date date, x bigint"
    )
    baseline_model, outlier_model = (
        PaymentModel.train(
            claims_df.withColumns({"x": value, LABEL: value}), ["x"], SMALL_FOREST
        )
        for value in (col("x"), x_with_outliers)
    )
    assert collect_sorted_rows(outlier_model.score(eval_df)) == collect_sorted_rows(
        baseline_model.score(eval_df)
    )


def test_null_and_unseen_feature_values_use_fitted_preprocessing(table):
    schema = "id int, x double, kind string, y int"
    train_df = table(
        [(1, 1.0, "a", 1), (2, 1.0, None, 2), (3, 5.0, "a", 3), (4, 5.0, "a", 4)],
        schema,
    )
    model = Regressor.fit(train_df, "id", ["x", "kind"], "y", SMALL_FOREST)
    transformed_rows = model.pipeline.transform(
        table([(1, None, None, 0), (2, 7.0, "new", 0)], schema)
    ).collect()
    assert [list(row._features.toArray()) for row in transformed_rows] == [
        [0, 1, 0],
        [2, 0, 0],
    ]


def test_resumed_stream_reuses_saved_model_and_matches_batch_predictions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "inbox/batch=2"):
        streaming.stream_claim_scoring(
            spark, awkward_dir, str(tmp_path), learner=SMALL_FOREST
        )
    model_mtimes = get_data_file_mtimes(tmp_path / "model")
    scored_df = streaming.stream_claim_scoring(
        spark, awkward_dir, str(tmp_path), learner=SMALL_FOREST
    )
    unsettled_df = read_typed_claims(spark, awkward_dir).where(
        "paid_date IS NULL OR service_date IS NULL"
    )
    assert model_mtimes and get_data_file_mtimes(tmp_path / "model") == model_mtimes
    assert collect_sorted_rows(
        scored_df.where("predicted_days = batch_days"), "claim_id"
    ) == collect_sorted_rows(unsettled_df, "claim_id")
    assert scored_df.count() == unsettled_df.count()


def test_forest_is_independent_of_shuffle_partition_count(spark):
    train_df = spark.range(12_000).selectExpr(
        "id", "double(id % 97) AS x", "id % 13 AS y"
    )
    baseline_model = Regressor.fit(train_df, "id", ["x"], "y", SMALL_FOREST)
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        more_partitions_model = Regressor.fit(train_df, "id", ["x"], "y", SMALL_FOREST)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert collect_sorted_rows(
        more_partitions_model.predict(train_df.limit(97))
    ) == collect_sorted_rows(baseline_model.predict(train_df.limit(97)))


def test_fit_raises_when_categories_exceed_max_indicators(table):
    train_df = table([(1, "a", 1), (2, "b", 2)], "id int, kind string, y int")
    with pytest.raises(ValueError, match="Too many categories"):
        Regressor.fit(
            train_df, "id", ["kind"], "y", replace(SMALL_FOREST, max_indicators=1)
        )
