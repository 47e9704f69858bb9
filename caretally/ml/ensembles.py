"""Histogram-based tree ensembles for large training sets, trained level by level on Spark.

The algorithm matches MLlib's: binned features, Poisson bootstrap and splits that minimise squared error. However, MLlib
scans every one-hot column of every row, for each tree and level. Here a categorical feature is a single column whatever
its cardinality, and rows are cached as binary blocks. Tasks emit only histograms, whose size is independent of row count.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, rint, xxhash64

from caretally.ml.histograms import (
    NODE_DTYPE,
    Block,
    PackedHistogram,
    build_histogram,
    predict,
    split_level,
    to_bins,
)

Distribution = Sequence[tuple[float, float]]

MAX_HISTOGRAM_CELLS = 2_000_000
CELLS_PER_PASS = 12_000_000
ROWS_PER_TASK = (50_000, 4_000_000)
ROUNDS_PER_LINEAGE = 20

# Cache blocks deserialised to avoid decompressing them on each of hundreds of passes.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_SHARED_PARAMS = {
    "featuresCol",
    "labelCol",
    "predictionCol",
    "maxDepth",
    "maxBins",
    "cacheNodeIds",
    "seed",
}
_SUPPORTED_PARAMS = {
    RandomForestRegressor: _SHARED_PARAMS
    | {"numTrees", "featureSubsetStrategy", "bootstrap"},
    GBTRegressor: _SHARED_PARAMS | {"maxIter", "stepSize"},
}


class TreeEnsemble(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Pipeline stage that appends a column with the sum of its trees' predictions."""

    model = Param(
        Params._dummy(),
        "model",
        "the features' edges and widths, the depth, and the nodes in Base64",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_edges, bin_counts, depth, encoded_nodes = self.getOrDefault(self.model)
        trees = np.frombuffer(base64.b64decode(encoded_nodes), NODE_DTYPE).reshape(
            -1, 2 << depth
        )

        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                predict(
                    trees,
                    to_bins(
                        [column.to_numpy() for column in columns], bin_edges, bin_counts
                    ),
                    depth,
                )
            )

        return dataset.withColumn(
            self.getOutputCol(), arrow_udf(score, "double")(*self.getInputCols())
        )


def fit_ensemble(
    estimator: Estimator,
    df: DataFrame,
    key_col: str,
    numeric_quantiles: Mapping[str, Distribution],
    indexed_cols: Sequence[str],
) -> TreeEnsemble | None:
    """Fit a tree ensemble with an MLlib regressor's params, on numeric and ``StringIndexer`` columns of all rows.

    ``numeric_quantiles`` maps each numeric column to its quantiles, as (value, cumulative fraction) pairs.
    Returns None, so the caller can fall back to MLlib, if the regressor sets params outside ``_SUPPORTED_PARAMS``,
    subsamples features at each split, or would need more than ``MAX_HISTOGRAM_CELLS`` for one level of one tree.
    """
    if not _is_supported(estimator):
        return None
    depth = estimator.getMaxDepth()
    label = col(estimator.getLabelCol()).cast("double")
    bin_edges = [
        _compute_bin_edges(distribution, estimator.getMaxBins())
        for distribution in numeric_quantiles.values()
    ]
    categories = [df.schema[name].metadata["ml_attr"]["vals"] for name in indexed_cols]
    bin_counts = [*(len(edges) + 1 for edges in bin_edges), *map(len, categories)]
    if sum(bin_counts) << (depth - 1) > MAX_HISTOGRAM_CELLS:
        return None

    # Quantise labels to multiples of a power of two so that all sums are exact and the model is the same on any cluster.
    row_count, sum_of_squares = df.agg(count("*"), F.sum(label * label)).first()
    resolution = 2.0 ** (math.frexp(math.sqrt(row_count * sum_of_squares))[1] - 50)
    quantised_label = rint(label / resolution) * resolution
    row_hash = xxhash64(key_col, label)
    train_df = df.select(
        *numeric_quantiles,
        *indexed_cols,
        quantised_label.alias("_label"),
        row_hash.alias("_hash"),
    )
    blocks = _build_binned_blocks(train_df, row_count, bin_edges, bin_counts).persist(
        _STORAGE_LEVEL
    )
    try:
        if isinstance(estimator, GBTRegressor):
            trees = _fit_boosted_trees(
                estimator, blocks, bin_counts, len(bin_edges), resolution
            )
        else:
            trees = _fit_bagged_trees(estimator, blocks, bin_counts, len(bin_edges))
    finally:
        blocks.unpersist()
    model = [bin_edges, bin_counts, depth, base64.b64encode(trees.tobytes()).decode()]
    return TreeEnsemble()._set(
        inputCols=[*numeric_quantiles, *indexed_cols],
        outputCol=estimator.getPredictionCol(),
        model=model,
    )


def _is_supported(estimator: Estimator) -> bool:
    if type(estimator) not in _SUPPORTED_PARAMS:
        return False
    defaults = {
        param.name: value
        for param, value in type(estimator)().extractParamMap().items()
    }
    overridden = {
        param.name
        for param, value in estimator.extractParamMap().items()
        if value != defaults.get(param.name)
    }
    params_supported = overridden <= _SUPPORTED_PARAMS[type(estimator)]
    return (
        params_supported
        and estimator.getFeatureSubsetStrategy() == "all"
        and estimator.getMaxDepth() > 0
    )


def _compute_bin_edges(distribution: Distribution, max_bins: int) -> list[float]:
    """Return midpoint edges for ``max_bins`` roughly equal-frequency bins, or one bin per value if there are fewer."""
    values, cdf = np.array(distribution).T
    edges, start, binned_fraction = [], 0, 0.0
    while (remaining_bins := max_bins - len(edges)) > 1 and start < len(values) - 1:
        end = start
        if len(values) - start > remaining_bins:
            end += np.abs(
                cdf[start:-1] - binned_fraction - (1 - binned_fraction) / remaining_bins
            ).argmin()
        edges.append(float(values[end] / 2 + values[end + 1] / 2))
        start, binned_fraction = end + 1, cdf[end]
    return edges


def _build_binned_blocks(
    df: DataFrame,
    row_count: int,
    bin_edges: Sequence[Sequence[float]],
    bin_counts: Sequence[int],
) -> RDD[Block]:
    """Bin (features, label, hash) rows into blocks before the shuffle, then repartition into full waves of tasks."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels, hashes = (column.to_numpy() for column in batch.columns)
            arrays = {
                "bins": to_bins(features, bin_edges, bin_counts),
                "labels": labels,
                "hashes": hashes,
            }
            yield pa.RecordBatch.from_pydict(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def unpack(row: Row) -> Block:
        bins = np.frombuffer(row.bins, np.min_scalar_type(max(bin_counts))).reshape(
            len(bin_counts), -1
        )
        return bins, np.frombuffer(row.labels), np.frombuffer(row.hashes, np.uint64)

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_partitions, min_partitions = (
        math.ceil(row_count / size) for size in ROWS_PER_TASK
    )
    num_partitions = min(
        max_partitions, num_cores * math.ceil(min_partitions / num_cores)
    )
    return (
        df.mapInArrow(pack, "bins binary, labels binary, hashes binary")
        .repartition(num_partitions)
        .rdd.map(unpack)
    )


def _fit_bagged_trees(
    estimator: RandomForestRegressor,
    blocks: RDD[Block],
    bin_counts: Sequence[int],
    num_numeric: int,
) -> np.ndarray:
    """Fit trees on bootstrap samples, scaling their values so that summing the predictions gives their mean."""
    num_trees = estimator.getNumTrees()
    depth = estimator.getMaxDepth()
    seeds = np.random.default_rng(estimator.getSeed() % 2**64).integers(
        2**64, size=num_trees, dtype=np.uint64
    )
    salts = [seed | 1 if estimator.getBootstrap() else None for seed in seeds.tolist()]
    trees_per_pass = CELLS_PER_PASS // (sum(bin_counts) << (depth - 1))
    salt_batches = [
        salts[start : start + trees_per_pass]
        for start in range(0, num_trees, trees_per_pass)
    ]
    trees = np.concatenate(
        [
            _grow_trees(blocks, batch, depth, bin_counts, num_numeric)
            for batch in salt_batches
        ]
    )
    trees["value"] /= num_trees
    return trees


def _fit_boosted_trees(
    estimator: GBTRegressor,
    blocks: RDD[Block],
    bin_counts: Sequence[int],
    num_numeric: int,
    resolution: float,
) -> np.ndarray:
    """Fit trees on the residuals. As in MLlib, the first tree has weight 1 and the gradient is twice the residual."""
    depth = estimator.getMaxDepth()
    trees = []
    cached_rdds = []
    try:
        for iteration in range(estimator.getMaxIter()):
            # Periodically recompute residuals from the labels to keep the lineage short without checkpointing.
            source_rdd, trees_to_apply = (
                (cached_rdds[-1], trees[-1:])
                if iteration % ROUNDS_PER_LINEAGE
                else (blocks, trees[:])
            )
            cached_rdds.append(
                _compute_residuals(source_rdd, trees_to_apply, depth).persist(
                    _STORAGE_LEVEL
                )
            )
            (tree,) = _grow_trees(
                cached_rdds[-1], [None], depth, bin_counts, num_numeric
            )
            tree["value"] = (
                np.rint(
                    tree["value"]
                    * (2 * estimator.getStepSize() if iteration else 1)
                    / resolution
                )
                * resolution
            )
            trees.append(tree)
            if iteration:
                cached_rdds.pop(0).unpersist()
    finally:
        for residuals in cached_rdds:
            residuals.unpersist()
    return np.array(trees)


def _compute_residuals(
    blocks: RDD[Block], trees: Sequence[np.ndarray], depth: int
) -> RDD[Block]:
    return blocks.map(
        lambda block: (block[0], block[1] - predict(trees, block[0], depth), None)
    )


def _grow_trees(
    blocks: RDD[Block],
    salts: Sequence[int | None],
    depth: int,
    bin_counts: Sequence[int],
    num_numeric: int,
) -> np.ndarray:
    """Grow one tree per salt, making one pass over the data per level."""
    trees = np.zeros((len(salts), 2 << depth), NODE_DTYPE)
    num_partitions = blocks.getNumPartitions()
    for level in range(depth):
        partial_trees = trees[:, : 4 << level].copy()

        def build_histograms(
            partition: Iterable[Block],
            partial_trees: np.ndarray = partial_trees,
            level: int = level,
        ) -> Iterator[tuple[int, PackedHistogram]]:
            partition = list(partition) if len(salts) > 1 else partition
            return (
                (
                    tree_id,
                    build_histogram(
                        partition, partial_trees[tree_id], level, bin_counts, salt
                    ),
                )
                for tree_id, salt in enumerate(salts)
            )

        def split_nodes(
            group: tuple[int, Iterable[PackedHistogram]],
            partial_trees: np.ndarray = partial_trees,
            level: int = level,
        ) -> tuple:
            return group[0], split_level(
                partial_trees[group[0]], group[1], level, bin_counts, num_numeric
            )

        histograms = blocks.mapPartitions(build_histograms)
        if (
            len(salts) == 1
            and num_partitions * sum(bin_counts) << level <= MAX_HISTOGRAM_CELLS
        ):
            updated_trees = [split_nodes((0, histograms.values().collect()))]
        else:
            updated_trees = (
                histograms.groupByKey(min(len(salts), num_partitions), int)
                .map(split_nodes)
                .collect()
            )
        for tree_id, nodes in updated_trees:
            trees[tree_id, : len(nodes)] = nodes
    return trees
