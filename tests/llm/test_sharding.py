"""Tests for the shard lookup table and shard assignment."""

import re
from collections import Counter

import pytest
import xxhash
from caretally.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.support import collect_sorted_rows


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    shard_names = make_shard_names(100)
    assert set(Counter(build_lookup_table(shard_names)).values()) == {655, 656}
    assert build_lookup_table(shard_names[::-1]) == build_lookup_table(shard_names)


def test_adding_shard_remaps_few_slots_between_existing_shards():
    before = build_lookup_table(make_shard_names(50))
    after = build_lookup_table(make_shard_names(51))
    extra_remaps = sum(
        old != new != "shard-00050" for old, new in zip(before, after, strict=True)
    )
    assert extra_remaps < 0.01 * TABLE_SLOTS


@pytest.mark.parametrize(
    ("shards", "n_slots"), [("ab", 9), ("ab", 1), ("aa", 7), ("", 7), ("abc", 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError, match="must be"):
        build_lookup_table(list(shards), n_slots)


def test_null_id_rows_are_evenly_sharded_and_round_trip(spark, table, tmp_path):
    docs_df = table(
        [(None, f"text {i}") for i in range(400)], "doc_id bigint, text string"
    )
    sharded_df = assign_shards(docs_df, make_shard_names(4), n_slots=251)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted_rows(sharded_df)
    assert all(
        70 < count < 130
        for _, count in collect_sorted_rows(sharded_df.groupBy("shard").count())
    )
