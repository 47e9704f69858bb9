"""Data quality rules for validating tables before publishing and quarantining invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from caretally.functions import all_not_null
from caretally.functions.arrays import true_condition_names


class DataQualityError(ValueError):
    """Raised when data fails a quality rule that must pass before publishing."""


@dataclass(frozen=True)
class RowRule:
    """Row-level check that fails rows where the SQL predicate ``fails_when`` is true. A null result passes."""

    name: str
    table: str
    fails_when: str


@dataclass(frozen=True)
class UniqueRule:
    """Uniqueness check that fails every row with a duplicate key. Rows with a null in any key column are ignored."""

    name: str
    table: str
    columns: Sequence[str]

    def failing_keys(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the duplicate keys with their row ``count``."""
        return _count_by_key(tables[self.table], self.columns).where(col("count") > 1)


@dataclass(frozen=True)
class ForeignKeyRule:
    """Referential integrity check that fails rows whose non-null ``column`` is not in ``parent.parent_column``."""

    name: str
    table: str
    column: str
    parent: str
    parent_column: str

    def failing_keys(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the orphaned keys with their row ``count``."""
        parent_keys_df = tables[self.parent].select(
            col(self.parent_column).alias(self.column)
        )
        return _count_by_key(tables[self.table], [self.column]).join(
            parent_keys_df, self.column, "left_anti"
        )


Rule = RowRule | UniqueRule | ForeignKeyRule


def check_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with ``rule_name``, ``checked_rows``, ``failed_rows`` and ``passed``.

    All row rules for a table run in a single scan. Key rules aggregate by key first, so hot keys do not cause skew.
    """
    reports = [
        _check_table(tables, table, [rule for rule in rules if rule.table == table])
        for table in dict.fromkeys(rule.table for rule in rules)
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("failed_rows") == 0
    )


def raise_on_failed_rules(report_df: DataFrame) -> None:
    """Raise :class:`DataQualityError` if a report from :func:`check_rules` contains any failed rule."""
    failures = (
        report_df.where(~col("passed")).select("rule_name", "failed_rows").collect()
    )
    if failures:
        raise DataQualityError(
            "Failed rules: "
            + ", ".join(f"{name} ({count} rows)" for name, count in failures)
        )


def split_rejects(
    df: DataFrame, reject_conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows. Rejected rows list every matching condition's name in ``reasons``."""
    is_rejected = reduce(
        lambda acc, condition: acc | condition, reject_conditions.values()
    ).eqNullSafe(True)
    return df.where(~is_rejected), df.where(is_rejected).withColumn(
        "reasons", true_condition_names(reject_conditions)
    )


def _check_table(
    tables: Mapping[str, DataFrame], table: str, rules: Sequence[Rule]
) -> DataFrame:
    count_exprs, result_structs = [], []
    for index, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            count_exprs.append(count_if(expr(rule.fails_when)).alias(f"failed_{index}"))
            failed_count = col(f"failed_{index}")
        else:
            failed_count = coalesce(
                rule.failing_keys(tables).agg(F.sum("count")).scalar(), lit(0)
            )
        result_structs.append(
            struct(lit(rule.name).alias("rule_name"), failed_count.alias("failed_rows"))
        )
    totals_df = tables[table].agg(F.count("*").alias("checked_rows"), *count_exprs)
    report_df = totals_df.select(
        "checked_rows", array(*result_structs).alias("results")
    )
    return report_df.select("checked_rows", inline("results")).select(
        "rule_name", "checked_rows", "failed_rows"
    )


def _count_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(all_not_null(*columns)).groupBy(*columns).count()
