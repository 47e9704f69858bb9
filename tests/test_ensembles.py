"""Tests for histogram-based tree ensembles, compared against MLlib on synthetic data."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from caretally.ml.ensembles import TreeEnsemble
from caretally.ml.histograms import NODE_DTYPE, build_histogram
from caretally.ml.regression import Regressor, boosted_trees, random_forest
from caretally.operators import quantiles
from tests.support import collect_sorted_rows

FEATURES = ["x", "z", "constant", "kind"]


def make_noisy_df(spark, n_rows, n_categories=9):
    features_df = spark.range(n_rows).selectExpr(
        "id",
        "double(pmod(hash(id, 1), 23)) AS x",
        "pmod(hash(id, 2), 7) AS z",
        "1 AS constant",
        f"string(nullif(pmod(hash(id, 3), {n_categories}), 0)) AS kind",
    )
    return features_df.selectExpr(
        "*",
        "x * z + if(kind IS NULL, 90, if(kind = '3', -40, 0)) + hash(id) / 2e8 AS y",
    )


def fit_regressor(df, learner, **overrides):
    return Regressor.fit(df, "id", FEATURES, "y", replace(learner, **overrides))


def collect_predictions(model, df):
    return [
        prediction
        for _, prediction in collect_sorted_rows(model.predict(df), "id", "prediction")
    ]


def test_histogram_tree_matches_mllib(spark):
    train_df = make_noisy_df(spark, 3000)
    forest = random_forest(trees=2, depth=6)
    no_bootstrap_forest = replace(
        forest, estimator=lambda: forest.estimator().setBootstrap(False)
    )
    edge_case_df = train_df.selectExpr(
        "-id - 1", "double(NULL)", "z * 3 - 5", "constant", "'unseen'", "y"
    ).where("id < 20")
    histogram_model = fit_regressor(train_df, no_bootstrap_forest, histograms_from=0)
    eval_df = train_df.union(edge_case_df)
    assert isinstance(histogram_model.pipeline.stages[-2], TreeEnsemble)
    assert collect_predictions(histogram_model, eval_df) == pytest.approx(
        collect_predictions(fit_regressor(train_df, no_bootstrap_forest), eval_df),
        abs=1e-6,
    )


def test_large_forest_is_independent_of_partitioning_and_scores_stream_after_reload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("Every indicator would be visited."),
    )
    train_df = make_noisy_df(spark, 100_000, 300)
    eval_df = make_noisy_df(spark, 600, 300)
    forest = random_forest(trees=4, depth=8)
    model = fit_regressor(train_df, forest)
    expected = collect_predictions(model, eval_df)
    assert (
        np.abs(
            np.array(expected) - [y for _, y in collect_sorted_rows(eval_df, "id", "y")]
        ).mean()
        < 6
    )
    assert (
        collect_predictions(fit_regressor(train_df.repartition(7), forest), eval_df)
        == expected
    )

    model.save(str(tmp_path / "model"))
    eval_df.write.parquet(str(tmp_path / "probes"))
    stream_df = spark.readStream.schema(eval_df.schema).parquet(
        str(tmp_path / "probes")
    )
    stream_writer = (
        Regressor.load(str(tmp_path / "model"))
        .predict(stream_df)
        .writeStream.trigger(availableNow=True)
    )
    stream_writer.start(
        str(tmp_path / "scored"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scored")), "id", "prediction"
    ) == list(enumerate(expected))


def test_bootstrap_weights_are_poisson_and_uncorrelated_across_trees():
    seeds = np.random.default_rng(0).integers(2**64, size=50_002, dtype=np.uint64)
    n_rows = 50_000
    block = (np.arange(n_rows, dtype=np.uint16)[None], np.ones(n_rows), seeds[2:])
    weights = np.zeros((2, n_rows))
    for tree_weights, salt in zip(weights, seeds[:2].tolist(), strict=True):
        nonempty_bitmap, bin_stats = build_histogram(
            [block], np.zeros(4, NODE_DTYPE), 0, [n_rows], salt | 1
        )
        tree_weights[np.flatnonzero(np.unpackbits(nonempty_bitmap))] = bin_stats.real
    assert [weights.mean(), (weights == 0).mean()] == pytest.approx(
        [1, np.exp(-1)], abs=0.01
    )
    assert np.cov(weights) == pytest.approx(np.eye(2), abs=0.03)


def test_unsupported_histogram_params_fall_back_to_mllib(spark):
    model = fit_regressor(
        make_noisy_df(spark, 100),
        random_forest(2, 2, features_per_split="sqrt"),
        histograms_from=0,
    )
    assert model.pipeline.stages[-2].getFeatureSubsetStrategy() == "sqrt"


def test_distributions_return_values_at_evenly_spaced_quantiles(spark):
    df = spark.range(100).selectExpr("greatest(id, 59) AS x", "int(NULL) AS empty")
    actual = quantiles.ColumnDistributions(df, ["x", "empty"]).distributions(4)
    assert actual == {"x": [(59, 0.6), (74, 0.75), (99, 1)], "empty": []}


def test_histogram_boosting_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr("caretally.ml.ensembles.ROUNDS_PER_LINEAGE", 3)
    train_df = make_noisy_df(spark, 3000)
    learner = boosted_trees(trees=5, depth=3)
    histogram_model = fit_regressor(train_df, learner, histograms_from=0)
    assert isinstance(histogram_model.pipeline.stages[-2], TreeEnsemble)
    assert collect_predictions(histogram_model, train_df) == pytest.approx(
        collect_predictions(fit_regressor(train_df, learner), train_df), abs=1e-6
    )


def test_medians_and_bins_share_a_single_scan(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles, "numeric_values", scan_spy := Mock(wraps=quantiles.numeric_values)
    )
    fit_regressor(
        make_noisy_df(spark, 100), boosted_trees(trees=1, depth=1), histograms_from=0
    )
    assert scan_spy.call_count == 1
