"""Column expressions for ``IN``, ``ANY`` and ``ALL`` over a correlated subquery, using SQL's three-valued logic.

Spark does not support ``ANY`` or ``ALL`` subqueries, and plans ``NOT IN`` as a nested loop join. This module aggregates
the subquery to one summary per correlation key, which avoids comparing each row with every value in its group.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, struct, when

from caretally.functions import ColumnOrName, as_column, all_not_null
from caretally.operators.joins import skew_join

# Maps each inequality to its comparison function and the group bound (min or max) that determines the ANY result.
_INEQUALITY_OPERATORS = {
    ">": (operator.gt, "least"),
    ">=": (operator.ge, "least"),
    "<": (operator.lt, "greatest"),
    "<=": (operator.le, "greatest"),
}
_NEGATED_OPERATORS = {">": "<=", ">=": "<", "<": ">=", "<=": ">", "=": "<>", "<>": "="}


def group_summary(value: ColumnOrName) -> Column:
    """Aggregate a group to the min, max and null flag that the predicates below need.

    Left-join the result; a null summary means the group is empty.
    """
    return struct(
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        bool_or(as_column(value).isNull()).alias("has_null"),
    )


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    flag_col: str,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``EXISTS`` column: true if ``lookup_df`` has a row with the same non-null join key."""
    keys_df = (
        lookup_df.select(*on)
        .where(all_not_null(*on))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return skew_join(df, keys_df, on, "left", sample_from=sample_from).fillna(
        {flag_col: False}
    )


def is_in(value: ColumnOrName, group: ColumnOrName, found: ColumnOrName) -> Column:
    """Evaluate ``value IN (group)``, where ``found`` indicates whether any group member is known to match."""
    group = as_column(group)
    is_unknown = as_column(value).isNull() | group["has_null"]
    return (
        when(group.isNull(), False)
        .when(as_column(found), True)
        .when(~is_unknown, False)
    )


def holds_for_any(
    value: ColumnOrName,
    comparison: str,
    group: ColumnOrName,
    is_member: ColumnOrName | None = None,
) -> Column:
    """Evaluate ``value <comparison> ANY (group)``, which is false for an empty group.

    Membership cannot be derived from the summary, so ``=`` requires ``is_member``, e.g. from :func:`flag_matches`.
    """
    value, group = as_column(value), as_column(group)
    if comparison in _INEQUALITY_OPERATORS:
        compare, bound_field = _INEQUALITY_OPERATORS[comparison]
        return is_in(value, group, compare(value, group[bound_field]))
    if comparison == "<>":
        return is_in(
            value, group, (value != group["least"]) | (value != group["greatest"])
        )
    if comparison != "=" or is_member is None:
        raise ValueError(
            f"The comparison must be one of {list(_NEGATED_OPERATORS)}; = ANY and <> ALL need is_member."
        )
    return is_in(value, group, is_member)


def holds_for_all(
    value: ColumnOrName,
    comparison: str,
    group: ColumnOrName,
    is_member: ColumnOrName | None = None,
) -> Column:
    """Evaluate ``value <comparison> ALL (group)``, which is true for an empty group. ``<>`` requires ``is_member``."""
    return ~holds_for_any(
        value, _NEGATED_OPERATORS.get(comparison, comparison), group, is_member
    )
