"""Tree ensemble regressors bundled with their feature preprocessing as a single persistable pipeline."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from caretally.ml.ensembles import fit_ensemble
from caretally.ml.scaling import ScalerStats, moments, scaler_stats_from_moments
from caretally.ml.split import SEED
from caretally.operators.quantiles import ColumnDistributions
from caretally.runtime.workspace import checkpoint

UNKNOWN = "Unknown"
PREDICTION = "prediction"
# Training scales out to this many tasks before rows per task exceed the lower bound of TRAINING_ROWS_PER_TASK.
DEFAULT_TRAINING_TASKS = 8
TRAINING_ROWS_PER_TASK = (2_000, 250_000)
QUANTILE_STEPS = 10_000


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for a regression model.

    Attributes:
        estimator: Factory for the MLlib regressor.
        standardise: Whether numeric features are centred and scaled first.
        averages_labels: Whether predictions are means of training labels, and so must lie in their range.
        max_indicators: If set, the maximum total number of categories to one-hot encode, checked before collecting them.
        histograms_from: Minimum number of training rows at which :func:`fit_ensemble` is used, where supported.
    """

    estimator: Callable[[], Estimator]
    standardise: bool
    averages_labels: bool
    max_indicators: int | None = None
    histograms_from: int = 100_000


def random_forest(
    trees: int = 100,
    depth: int = 10,
    max_bins: int = 128,
    features_per_split: str = "all",
) -> ModelSpec:
    """Return the spec for a random forest regressor on standardised features."""

    def build_estimator() -> Estimator:
        return RandomForestRegressor(
            numTrees=trees,
            maxDepth=depth,
            maxBins=max_bins,
            featureSubsetStrategy=features_per_split,
            cacheNodeIds=True,
            seed=SEED,
        )

    return ModelSpec(build_estimator, standardise=True, averages_labels=True)


def boosted_trees(
    trees: int = 100, depth: int = 5, learning_rate: float = 0.1
) -> ModelSpec:
    """Return the spec for gradient-boosted regression trees with squared error loss."""

    def build_estimator() -> Estimator:
        return GBTRegressor(
            maxIter=trees,
            maxDepth=depth,
            stepSize=learning_rate,
            lossType="squared",
            seed=SEED,
        )

    return ModelSpec(build_estimator, standardise=False, averages_labels=False)


@dataclass(frozen=True)
class Regressor:
    """A fitted model, including imputation, scaling and encoding. Scores both batch and streaming DataFrames."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        key_col: str,
        feature_cols: Sequence[str],
        label_col: str,
        spec: ModelSpec,
    ) -> Regressor | None:
        """Fit on rows whose label and numeric features must be non-null. Return None if the input is empty.

        When scoring, null numeric features are imputed with the training median. String features are one-hot
        encoded, with null treated as ``Unknown`` and unseen values encoded as all zeros.
        """
        dtypes = dict(train_df.dtypes)
        categorical_cols = [name for name in feature_cols if dtypes[name] == "string"]
        numeric_cols = [name for name in feature_cols if name not in categorical_cols]
        scaled_cols = numeric_cols if spec.standardise else []
        summary_df = train_df.agg(
            count("*"), F.min(label_col), F.max(label_col), *map(moments, scaled_cols)
        )
        row_count, min_label, max_label, *column_moments = summary_df.first()
        if not row_count:
            return None
        scaler_stats = dict.fromkeys(
            numeric_cols, ScalerStats(0.0, 1.0)
        ) | scaler_stats_from_moments(scaled_cols, column_moments)
        distributions = (
            ColumnDistributions(train_df, numeric_cols) if numeric_cols else None
        )
        medians = distributions.medians() if distributions else {}
        preprocessor = Pipeline(
            stages=_build_feature_stages(
                train_df, scaler_stats, medians, categorical_cols, spec
            )
        ).fit(train_df)
        features_df = preprocessor.transform(train_df)

        estimator = spec.estimator().setParams(
            featuresCol="_features", labelCol=label_col, predictionCol="_raw"
        )
        model = None
        if row_count >= spec.histograms_from:
            quantiles = (
                distributions.distributions(QUANTILE_STEPS) if distributions else {}
            )
            scaled_quantiles = {
                f"_number_{name}": [
                    ((value - mean) / stddev, fraction)
                    for value, fraction in quantiles[name]
                ]
                for name, (mean, stddev) in scaler_stats.items()
            }
            model = fit_ensemble(
                estimator,
                features_df,
                key_col,
                scaled_quantiles,
                [f"_index_{name}" for name in categorical_cols],
            )
        model = model or _fit_on_vectors(
            estimator,
            features_df.select(key_col, "_features", label_col),
            key_col,
            row_count,
        )

        # Clamp because floating-point rounding can push a mean slightly outside the label range.
        clamp_expr = f"least(greatest(_raw, {_sql_double_literal(min_label)}), {_sql_double_literal(max_label)})"
        output_stage = _add_columns_transformer(
            {PREDICTION: clamp_expr if spec.averages_labels else "_raw"}
        )
        return cls(PipelineModel([*preprocessor.stages, model, output_stage]))

    @classmethod
    def load(cls, path: str) -> Regressor:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing output at ``path``."""
        self.pipeline.write().overwrite().save(path)

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Return the input with a prediction column appended."""
        return self.pipeline.transform(df).select(
            *df.columns, col(PREDICTION).alias(output_col)
        )


def mean_absolute_error(label_col: str, prediction_col: str = PREDICTION) -> Column:
    """Return an aggregate expression for the mean absolute error between label and prediction."""
    return avg(F.abs(col(label_col) - col(prediction_col)))


def _fit_on_vectors(
    estimator: Estimator, df: DataFrame, key_col: str, row_count: int
) -> Transformer:
    # Bootstrap samples are drawn per partition, so partitioning and ordering that depend only on the data give the
    # same model on any cluster. The checkpoint truncates the feature lineage for the estimator's many passes.
    max_partitions, min_partitions = (
        math.ceil(row_count / size) for size in TRAINING_ROWS_PER_TASK
    )
    num_partitions = max(min(max_partitions, DEFAULT_TRAINING_TASKS), min_partitions)
    return estimator.fit(
        checkpoint(
            df.repartition(num_partitions, key_col).sortWithinPartitions(key_col)
        )
    )


def _build_feature_stages(
    df: DataFrame,
    scaler_stats: Mapping[str, ScalerStats],
    medians: Mapping[str, float],
    categorical_cols: Sequence[str],
    spec: ModelSpec,
) -> list[Estimator | Transformer]:
    """Build the stages that assemble ``_features`` from the ``scaler_stats`` columns and ``categorical_cols``."""
    stages, assembler_inputs = [], []
    if scaler_stats:
        numeric_exprs = {
            f"_number_{name}": f"(coalesce(`{name}`, {_sql_double_literal(medians[name])}) - {_sql_double_literal(mean)}) / {_sql_double_literal(stddev)}"
            for name, (mean, stddev) in scaler_stats.items()
        }
        stages.append(_add_columns_transformer(numeric_exprs))
        assembler_inputs += numeric_exprs
    if categorical_cols:
        if spec.max_indicators is not None:
            _validate_cardinality(df, categorical_cols, spec.max_indicators)
        filled_cols, indexed_cols, one_hot_cols = (
            [f"_{step}_{name}" for name in categorical_cols]
            for step in ("text", "index", "hot")
        )
        stages += [
            # Add a prefix because OneHotEncoder names each attribute after its category and rejects empty names.
            _add_columns_transformer(
                {
                    f"_text_{name}": f"concat('is ', coalesce(`{name}`, '{UNKNOWN}'))"
                    for name in categorical_cols
                }
            ),
            # Unseen values get the last index, which the encoder drops, so they encode as all zeros.
            StringIndexer(
                inputCols=filled_cols,
                outputCols=indexed_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(
                inputCols=indexed_cols, outputCols=one_hot_cols, dropLast=True
            ),
        ]
        assembler_inputs += one_hot_cols
    return [*stages, VectorAssembler(inputCols=assembler_inputs, outputCol="_features")]


def _validate_cardinality(
    df: DataFrame, categorical_cols: Sequence[str], max_categories: int
) -> None:
    counts = (
        df.agg(*(count_distinct(name).alias(name) for name in categorical_cols))
        .first()
        .asDict()
    )
    if sum(counts.values()) > max_categories:
        raise ValueError(
            f"Too many categories for indicators: {counts}. Use Vocabulary.encode for the large ones."
        )


def _add_columns_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _sql_double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
