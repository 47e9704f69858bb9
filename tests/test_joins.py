"""Test that salted joins match plain joins and distribute hot keys across tasks."""

import itertools
import random
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, expr, spark_partition_id, when

from caretally.operators.intervals import explode_intervals_by_day
from caretally.operators.joins import join_on, salted_join, natural_join_keys, skew_join
from caretally.operators.ordered_join import ordered_join
from caretally.operators.quantified import holds_for_all, holds_for_any, group_summary
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture
def sides(table):
    """Return two DataFrames with hot join keys on the left, right and both sides, some of them unmatched."""
    rng = random.Random(3)
    left_keys = ["both", "left", "left only", None]
    right_keys = ["both", "right", "right only"]
    left_rows = [
        (rng.choice([*left_keys, str(rng.randrange(50))]), i % 9) for i in range(400)
    ]
    right_rows = [
        (rng.choice([*right_keys, str(rng.randrange(50))]), i) for i in range(200)
    ]
    return (
        table([*left_rows, ("right", 0)], "key string, a int"),
        table([*right_rows, ("left", 0), (None, 0)], "key string, b int"),
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(
    ("how", "many_to_many"),
    [
        ("inner", False),
        ("left", False),
        ("left_semi", False),
        ("left_anti", False),
        ("inner", True),
        ("left", True),
    ],
)
def test_salted_join_matches_plain_join(
    sides, no_broadcasts, how, many_to_many, null_safe
):
    left, right = sides
    salted_df = salted_join(
        left, right, ["key"], how, null_safe=null_safe, many_to_many=many_to_many
    )
    plain_df = left.join(
        right,
        left.key.eqNullSafe(right.key) if null_safe else left.key == right.key,
        how,
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        plain_df.drop(right.key)
    )


def test_skew_join_distributes_hot_key_across_tasks(spark, no_broadcasts):
    left = spark.range(30_000).select(
        when(col("id") < 27_000, 0).otherwise(col("id")).alias("key"), "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = skew_join(left, left.groupBy("key").count(), ["key"])
        rows_per_task = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(rows_per_task) == 30_000
    assert max(rows_per_task) < 15_000


@pytest.mark.parametrize("ordered", [False, True])
def test_high_fanout_key_is_distributed_across_tasks(spark, no_broadcasts, ordered):
    join_key = when(col("id") < 1400, 0).otherwise(col("id")).alias("key")
    left, right = (
        spark.range(1_500_000).select(join_key, col("id").alias(name)) for name in "ab"
    )
    if ordered:
        joined_df = ordered_join(left, right, ["key"], ["a"], ["b"])
    else:
        joined_df = skew_join(left, right, ["key"], many_to_many=True)
    rows_per_task = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1400**2 + 1_500_000 - 1400
    assert len(rows_per_task) == 4 and max(rows_per_task) < 1.6 * statistics.median(
        rows_per_task
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_ordered_join_sorts_without_post_join_shuffle(request, sides, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    left, right = sides[0].distinct(), sides[1]
    joined_df = ordered_join(left, right, ["key"], ["a", "key"], ["b"])
    assert (
        joined_df.collect()
        == left.join(right, "key").orderBy("a", "key", "b").collect()
    )
    assert "Exchange" not in get_executed_plan(joined_df).split("Join")[0]


def test_skew_join_broadcasts_only_small_side(spark):
    left = spark.range(1_500_000).select(col("id").alias("key"))
    assert "BroadcastHashJoin" in get_executed_plan(
        skew_join(left, left.limit(5), ["key"])
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        skew_join(left, left, ["key"], "left_anti")
    )


def test_salted_join_rejects_unsupported_join_type(sides):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(*sides, ["key"], "full")


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("right", [(None, 1, 3), ("r", None, 4)]),
        ("full", [(None, 1, 3), ("l", 2, None), ("r", None, 4)]),
    ],
)
def test_null_safe_outer_join_preserves_keys_from_both_sides(table, how, expected):
    left = table([(None, 1), ("l", 2)], "key string, a int")
    right = table([(None, 3), ("r", 4)], "key string, b int")
    assert (
        collect_sorted_rows(join_on(left, right, ["key"], how, null_safe=True))
        == expected
    )


def test_natural_join_requires_common_column(table):
    with pytest.raises(ValueError, match="no column in common"):
        natural_join_keys(table([], "a int"), table([], "b int"))


def test_long_interval_explodes_only_to_event_dates(table):
    start_date = date(2024, 1, 1)
    event_date = date(2030, 5, 5)
    intervals_df = table(
        [
            (1, start_date, date(2024, 1, 2)),
            (2, start_date, date.max),
            (3, event_date, start_date),
        ],
        "id int, a date, b date",
    )
    exploded_df = explode_intervals_by_day(
        intervals_df,
        "a",
        "b",
        table([(event_date,), (date(2020, 1, 1),), (None,)], "day date"),
    )
    assert collect_sorted_rows(exploded_df, "id", "day") == [
        (1, start_date),
        (1, date(2024, 1, 2)),
        (2, event_date),
    ]


@pytest.mark.parametrize("comparison", [">", ">=", "<", "<=", "=", "<>"])
def test_any_and_all_follow_three_valued_logic(table, comparison):
    groups = [
        list(group)
        for size in range(4)
        for group in itertools.combinations([1, 3, None], size)
    ]
    df = table(
        itertools.product([0, 1, 2, 3, 4, None], groups), "x int, items array<int>"
    )
    summary_df = (
        df.select("items", explode("items").alias("y"))
        .groupBy("items")
        .agg(group_summary("y").alias("group"))
    )
    actual_df = df.join(summary_df, "items", "left").select(
        "x",
        col("items").cast("string"),
        holds_for_any(
            "x", comparison, "group", is_member=expr("array_contains(items, x)")
        ),
        holds_for_all(
            "x", comparison, "group", is_member=expr("array_contains(items, x)")
        ),
    )
    expected_df = df.selectExpr(
        "x",
        "string(items)",
        f"exists(items, y -> x {comparison} y)",
        f"forall(items, y -> x {comparison} y)",
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
