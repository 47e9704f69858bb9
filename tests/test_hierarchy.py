"""Test hierarchy operators on deep trees and on cycles of varying length."""

import pytest

from caretally.operators.hierarchy import compute_root_paths, aggregate_subtrees
from tests.support import collect_sorted_rows

HIERARCHY_DEPTH = 130


@pytest.fixture
def nodes(table):
    chain = [
        (node_id, node_id - 1 if node_id else None, 2)
        for node_id in range(HIERARCHY_DEPTH)
    ]
    cycle = [(1000 + offset, 1000 + (offset + 1) % 5, 2) for offset in range(5)]
    return table(
        [*chain, *cycle, (2000, 1000, 2), (3000, 3000, 2), (4000, 9999, 2)],
        "id int, parent int, weight int",
    )


def test_compute_root_paths_handles_deep_chains_and_cycles(nodes):
    actual = {
        row.id: (row.path, row.root_parent)
        for row in compute_root_paths(nodes, "id", "parent").collect()
    }
    cycle_paths = dict.fromkeys([*range(1000, 1005), 2000, 3000], (None, None))
    chain_paths = {
        node_id: (list(range(node_id + 1)), None) for node_id in range(HIERARCHY_DEPTH)
    }
    assert actual == chain_paths | cycle_paths | {4000: ([4000], 9999)}


def test_aggregate_subtrees_includes_all_descendants(nodes):
    chain_totals = [
        (node_id, 2 * (HIERARCHY_DEPTH - node_id), HIERARCHY_DEPTH - 1 - node_id)
        for node_id in range(HIERARCHY_DEPTH)
    ]
    assert collect_sorted_rows(
        aggregate_subtrees(nodes, "id", "parent", ["weight"])
    ) == [*chain_totals, (4000, 2, 0)]
