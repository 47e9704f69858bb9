"""Tests for SimHash fingerprints, tiling and connected components against naive reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from caretally.llm.components import EDGE_SCHEMA, find_connected_components
from caretally.llm.simhash import (
    SimHashConfig,
    split_into_tiles,
    drop_near_duplicates,
    find_fingerprint_edges,
    build_group_masks,
    build_tile_pairs,
)
from caretally.runtime.workspace import stage
from tests.llm.support import lowercase_ascii
from tests.support import collect_sorted_rows


def compute_reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def compute_reference_components(fingerprints):
    """Return the smallest index in each fingerprint's component, linking pairs within Hamming distance 4."""
    components = {index: {index} for index in range(len(fingerprints))}
    for i, j in combinations(components, 2):
        if (
            (fingerprints[i] ^ fingerprints[j]) % 2**64
        ).bit_count() <= 4 and components[i] is not components[j]:
            merged = components[i] | components[j]
            components.update(dict.fromkeys(merged, merged))
    return [min(component) for component in components.values()]


def flip_random_bits(rng, value, n_bits):
    return (value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))) % 2**64


@pytest.mark.parametrize("group_rows", [10_000, 20])
def test_components_match_reference_with_small_tiles_and_groups(
    table, no_broadcasts, group_rows
):
    rng, values = random.Random(1), {0, 0b1111, 0b11111 << 20, 2**64 - 1, 2**63 - 1}
    for _ in range(120):
        value = rng.getrandbits(64)
        values |= {
            value := flip_random_bits(rng, value, rng.choice([1, 4, 4, 5]))
            for _ in range(5)
        }
    values |= {flip_random_bits(rng, value, 3) for _ in range(300)}
    signed_values = sorted(value - 2**64 * (value >= 2**63) for value in values)
    fingerprints_df = table([(value,) for value in signed_values], "fingerprint bigint")
    config = SimHashConfig(4, 4, 16, group_rows)
    roots = [
        signed_values[root_index]
        for root_index in compute_reference_components(signed_values)
    ]
    assert collect_sorted_rows(
        find_connected_components(find_fingerprint_edges(fingerprints_df, config))
    ) == [pair for pair in zip(signed_values, roots, strict=True) if pair[0] != pair[1]]


def test_tile_pairs_are_pruned_by_popcount_difference(table):
    rows = [((1 << popcount) - 1,) for popcount in (0, 4, 9, 13, 14)]
    tiles_df = stage(
        split_into_tiles(table(rows, "fingerprint bigint"), SimHashConfig(tile_rows=1))
    )
    max_popcounts = dict(collect_sorted_rows(tiles_df, "tile", "most_ones"))
    pairs = {
        (max_popcounts[left], max_popcounts[right])
        for left, right in collect_sorted_rows(build_tile_pairs(tiles_df, 4))
        if left != right
    }
    assert pairs == {(0, 4), (9, 13), (13, 14)}


@pytest.mark.parametrize(
    ("count", "n_masks"), [(1000, 1), (10**6, 5), (3 * 10**10, 15)]
)
def test_near_duplicates_match_under_at_least_one_mask_at_any_scale(count, n_masks):
    rng = random.Random(2)
    masks = build_group_masks(count, SimHashConfig())
    assert len(masks) == n_masks
    for diff_bits in (flip_random_bits(rng, 0, 4) for _ in range(3000)):
        assert any(not diff_bits & mask for mask in masks)


def test_connected_components_merges_path_and_star_graphs_across_tasks(
    spark, table, no_broadcasts
):
    path_nodes = random.Random(3).sample(range(-200, 200), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_sorted_rows(
            find_connected_components(table(edges, EDGE_SCHEMA), links_per_task=100)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == [(node, -200) for node in range(-199, 200)] + [
        (node, 1000) for node in [*range(1001, 1500), 5000]
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(table):
    rows = [
        (None, "a b"),
        (9, "A B"),
        (4, "a  b"),
        (4, "a  b"),
        (4, "other"),
        (None, "lone"),
        (None, "lone"),
    ]
    deduplicated_df = drop_near_duplicates(
        table([*rows, (7, None), (8, "")], "doc_id bigint, text string")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "lone"),
        (4, "a  b"),
        (4, "other"),
        (7, None),
    ]
