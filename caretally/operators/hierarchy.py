"""Traversal of parent-child hierarchies of any depth in O(log depth) passes, using pointer jumping.

Every node points to an ancestor, and each pass replaces that pointer with the ancestor's own, doubling the
distance. A recursive CTE would take one pass per level, has row and level limits, and never terminates on a cycle.

A root is a node whose parent is null or unknown. If no additional node reaches a root during a pass, the
remaining nodes must be in or below a cycle, so no depth limit is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, struct

from caretally.functions import all_not_null
from caretally.operators.joins import skew_join
from caretally.runtime.workspace import stage


def compute_root_paths(nodes_df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``path`` of keys from its root to itself, and the root's parent value as ``root_parent``.

    Both are null for a node that never reaches a root.
    """
    state_df = stage(
        _with_valid_parent(
            nodes_df.select(key_col, parent_col), key_col, parent_col
        ).select(
            key_col,
            "_ancestor",
            array(key_col).alias("path"),
            col(parent_col).alias("root_parent"),
        )
    )
    resolved_dfs, previous_count = [], None
    while True:
        resolved_dfs.append(state_df.where(col("_ancestor").isNull()))
        unresolved_df = state_df.where(all_not_null("_ancestor"))
        unresolved_count = unresolved_df.count()
        if unresolved_count in (0, previous_count):
            break
        ancestors_df = reduce(
            DataFrame.unionByName, resolved_dfs, unresolved_df
        ).select(
            col(key_col).alias("_ancestor"),
            struct("_ancestor", "path", "root_parent").alias("above"),
        )
        path = concat("above.path", "path").alias("path")
        joined_df = skew_join(unresolved_df, ancestors_df, ["_ancestor"])
        state_df = stage(
            joined_df.select(key_col, "above._ancestor", path, "above.root_parent")
        )
        previous_count = unresolved_count
    paths_df = reduce(DataFrame.unionByName, resolved_dfs).drop("_ancestor")
    return paths_df.unionByName(unresolved_df.select(key_col), allowMissingColumns=True)


def aggregate_subtrees(
    nodes_df: DataFrame, key_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the non-null ``measures`` over each node and its descendants, and add the subtree height as ``levels_below``.

    Nodes that never reach a root are dropped. After k passes a node holds the totals for the top 2**k levels
    of its subtree, and propagates them to the ancestor 2**k levels up. The transitive closure is never
    materialised, so each pass shuffles one row per node.
    """
    dtypes = {field.name: field.dataType for field in nodes_df.schema}
    linked_df = _with_valid_parent(
        nodes_df.select(key_col, parent_col, *measures), key_col, parent_col
    )
    state_df = stage(
        linked_df.select(key_col, "_ancestor", *measures, lit(0).alias("levels_below"))
    )
    distance, previous_count = 1, None
    while True:
        unresolved_df = state_df.where(all_not_null("_ancestor"))
        unresolved_count = unresolved_df.count()
        if unresolved_count in (0, previous_count):
            return state_df.where(col("_ancestor").isNull()).drop("_ancestor")
        propagated_df = unresolved_df.withColumns(
            {
                key_col: col("_ancestor"),
                "_ancestor": lit(None),
                "levels_below": col("levels_below") + distance,
            }
        )
        pointers_df = unresolved_df.select(
            col(key_col).alias("_ancestor"), col("_ancestor").alias("_further")
        )
        advanced_df = skew_join(
            state_df, pointers_df, ["_ancestor"], "left"
        ).withColumn("_ancestor", col("_further"))
        merged_df = (
            advanced_df.drop("_further")
            .unionByName(propagated_df)
            .groupBy(key_col)
            .agg(
                F.max("_ancestor").alias("_ancestor"),
                *(F.sum(name).cast(dtypes[name]).alias(name) for name in measures),
                F.max("levels_below").alias("levels_below"),
            )
        )
        state_df = stage(merged_df)
        distance = distance * 2
        previous_count = unresolved_count


def _with_valid_parent(nodes_df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Add ``_ancestor``: the parent key if it references an existing node, otherwise null."""
    node_keys_df = nodes_df.select(
        col(key_col).alias(parent_col), col(key_col).alias("_ancestor")
    )
    return skew_join(nodes_df, node_keys_df, [parent_col], "left")
