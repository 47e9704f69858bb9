"""Distributed connected components over 64-bit node IDs, without collecting the graph on a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from caretally.runtime.workspace import stage

EDGE_SCHEMA = "node bigint, parent bigint"
MAX_EDGES_IN_MEMORY = 1 << 19
ROWS_PER_TASK = 100_000


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Given ``(node, parent)`` edges, return each node with the minimum node ID in its component as ``parent``.

    Root nodes are omitted. Each iteration contracts the edges within each partition, then relinks every edge to the
    minimum parents of its endpoints (pointer jumping), which halves path lengths. The edge count never increases.
    """
    edges_df = relinked_df = stage(edges_df)
    while True:
        coalesced_df = coalesce_by_row_count(
            relinked_df.distinct(), edges_df.count(), links_per_task
        )
        edges_df = stage(coalesced_df.mapInArrow(_contract_batches, EDGE_SCHEMA))
        if _has_converged(edges_df):
            return edges_df
        relinked_df = _relink_to_parents(edges_df)


def coalesce_by_row_count(
    df: DataFrame, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Coalesce partitions based on ``row_count``, since narrow rows need far fewer partitions than full documents."""
    return df.coalesce(row_count // rows_per_task + 1)


def contract_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract ``(2, n)`` edge arrays into star graphs with the same connectivity, in chunks of ``MAX_EDGES_IN_MEMORY``."""
    buffer, buffer_size = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        buffer_size += edges.shape[1] + 1
        if buffer_size >= MAX_EDGES_IN_MEMORY:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, active_edges = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    active_edges = active_edges.reshape(2, -1)
    while active_edges.size:
        np.minimum.at(root, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        active_edges = root[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "parent": nodes[root[children]]})


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether the graph consists of disjoint stars, where every child node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    is_unresolved = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unresolved.alias("is_open"))
        .where("is_open")
        .isEmpty()
    )


def _relink_to_parents(edges_df: DataFrame) -> DataFrame:
    # Both sides of both joins read directly from a shuffle, so AQE can split partitions skewed by high-degree nodes.
    min_parent_df = stage(edges_df.groupBy("node").agg(F.min("parent").alias("least")))
    joined_df = edges_df.join(min_parent_df, "node").join(
        min_parent_df.toDF("parent", "grandparent"), "parent", "left"
    )
    src = when(col("parent") == col("least"), col("node")).otherwise(col("least"))
    dst = coalesce("grandparent", "parent")
    return joined_df.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
