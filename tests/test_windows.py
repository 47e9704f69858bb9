"""Tests that split windows match native Spark windows without processing a skewed group in a single task."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, first, last, rank, row_number

from caretally.operators.quantiles import column_medians, medians, quantiles
from caretally.operators.sequences import assign_sequential_keys, find_sequence_gaps
from caretally.operators.windows import (
    SplitWindow,
    lag,
    last_value,
    lead,
    nth_value,
    ntile,
)
from tests.support import collect_sorted_rows

NUM_ROWS = 3000
ORDER_COLUMNS = ["value", "id"]


@pytest.fixture
def records():
    """Return skewed records: two hot keys (one null) and many small groups, with frequent ties and null values."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"cold {rng.randrange(400)}"]),
            rng.choice([None, 0.0, 0.0, float(rng.randrange(-50, 50)), rng.random()]),
            row_id,
            rng.choice([None, row_id % 7]),
        )
        for row_id in range(NUM_ROWS)
    ]


@pytest.fixture
def rows(table, records):
    return table(records, "key string, value double, id int, payload int")


@pytest.mark.parametrize("by", [["key"], []], ids=["per group", "whole table"])
def test_split_window_functions_match_native_spark(rows, by):
    actual_df = (
        SplitWindow.over(rows, by, ORDER_COLUMNS)
        .ranks("position", "rank", "dense", total="size")
        .running_sum("so_far", "id", total="total")
        .navigate(
            back=lag("payload", 3),
            ahead=lead("payload", 2),
            second=nth_value("payload", 2),
        )
        .navigate(
            previous=lag("payload"),
            first=nth_value("payload", 1),
            last=last_value("payload"),
        )
        .aggregate(greatest=F.max("value"), filled=count("payload"))
        .result()
        .withColumn("tile", ntile("position", "size", 7))
    )
    ordered_window = Window.partitionBy(*by).orderBy(*ORDER_COLUMNS)
    rank_window = Window.partitionBy(*by).orderBy("value")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_df = rows.select(
        "*",
        row_number().over(ordered_window),
        rank().over(rank_window),
        dense_rank().over(rank_window),
        count("*").over(unbounded_window),
        F.sum("id").over(ordered_window),
        F.sum("id").over(unbounded_window),
        F.lag("payload", 3).over(ordered_window),
        F.lead("payload", 2).over(ordered_window),
        F.nth_value("payload", 2).over(unbounded_window),
        F.lag("payload").over(ordered_window),
        first("payload").over(unbounded_window),
        last("payload").over(unbounded_window),
        F.max("value").over(unbounded_window),
        count("payload").over(unbounded_window),
        F.ntile(7).over(ordered_window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_navigation_functions_span_small_and_empty_blocks(rows):
    subset_df = rows.where(col("id") < 40)
    split_window = SplitWindow.over(subset_df, ["key"], ORDER_COLUMNS, sample_from=rows)
    actual_df = split_window.navigate(
        back=lag("id", 4), ahead=lead("id", 4), third=nth_value("id", 3)
    ).result()
    ordered_window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    third_id = F.nth_value("id", 3).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    expected_df = subset_df.select(
        "*",
        F.lag("id", 4).over(ordered_window),
        F.lead("id", 4).over(ordered_window),
        third_id,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_hot_keys_are_split_into_small_blocks(rows):
    split_window = SplitWindow.over(rows, ["key"], ORDER_COLUMNS)
    max_block_size = (
        split_window._rows.groupBy("key", "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < NUM_ROWS / 8


def test_quantiles_are_exact(rows, records):
    values_by_key = {}
    for key, value, *_ in records:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    non_null_df = rows.where(col("value").isNotNull())
    median_by_key = {
        row.key: row.median for row in medians(non_null_df, ["key"], "value").collect()
    }
    assert median_by_key == pytest.approx(
        {key: statistics.median(values) for key, values in values_by_key.items()}
    )
    p90_by_key = dict(quantiles(non_null_df, ["key"], "value", {"p90": 0.9}).collect())
    assert p90_by_key == {
        key: sorted(values)[math.ceil(len(values) * 9 / 10) - 1]
        for key, values in values_by_key.items()
    }


def test_median_is_none_for_column_of_nulls_and_nans(table):
    df = table([(1.0, None), (2.0, math.nan)], "a double, b double")
    assert column_medians(df, ["a", "b"]) == {"a": 1.5, "b": None}


def test_finds_sequence_gaps_across_blocks(table):
    sequence_numbers = sorted(random.Random(2).sample(range(-500, 2500), 1500)) + [
        10**15
    ]
    gaps_df = find_sequence_gaps(
        table([(number,) for number in sequence_numbers * 2], "n bigint"), "n"
    )
    expected = [
        (low + 1, high - 1)
        for low, high in zip(sequence_numbers, sequence_numbers[1:])
        if high > low + 1
    ]
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_end") == expected


def test_assigns_sequential_keys_without_gaps(rows):
    keyed_df = assign_sequential_keys(rows, ["id"], "number", start=100, step=5)
    assert collect_sorted_rows(keyed_df, "id", "number") == [
        (row_id, 100 + 5 * row_id) for row_id in range(NUM_ROWS)
    ]
