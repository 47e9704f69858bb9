"""Near-duplicate detection with SimHash: an exact search for 64-bit fingerprints within a small Hamming distance.

Identical fingerprints are deduplicated first. The distinct fingerprints are sorted by popcount and split into tiles,
which are compared pairwise with XOR and a bit count. The difference in popcount is a lower bound on the Hamming
distance, so tile pairs whose popcount ranges are further apart than the radius are pruned.

Pruning only saves a constant factor, so a large corpus is first bucketed into groups such that every matching pair
shares at least one (see :func:`build_group_masks`), and tiles are compared only within their group. The unit of work
is a tile pair, regardless of group size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from caretally.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    contract_edges,
    coalesce_by_row_count,
)
from caretally.llm.texts import (
    NON_SPACE,
    TextBlock,
    text_digest,
    make_text_udf,
    sanitize_text,
)
from caretally.operators.joins import skew_join, join_aggregate
from caretally.runtime.parallelism import get_task_count
from caretally.runtime.workspace import stage

HASH_SEED = 42

_COMPARE_BATCH_ROWS = 64
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Fingerprints use ``shingle_words``-word shingles and match at Hamming distance <= ``radius``.

    ``tile_rows`` (the tile size) and ``group_rows`` (the average group size) only affect performance.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 1024
    group_rows: int = 8192


def near_duplicate_components(
    documents: DataFrame, settings: SimHashConfig | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts without words get fingerprint 0, which is matched like any other. Rows are matched on text only, even if
    they share an id. ``component_id`` is null if all ids in the component are null. Other columns are dropped.
    """
    components = _with_component_roots(
        documents.select("doc_id", "text"), settings or SimHashConfig()
    )
    min_ids = components.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_aggregate(components, min_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig | None = None
) -> DataFrame:
    """Keep the row with the minimum id in each component, unchanged. Null ids sort last, and ties keep a single row."""
    key = text_digest(
        concat(sanitize_text("doc_id"), lit(" "), sanitize_text("text"))
    ).alias("key")
    components = _with_component_roots(
        documents.select("doc_id", "text", key), settings or SimHashConfig()
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "key")
    keys_to_keep = components.groupBy("root").agg(F.min(sort_key)["key"].alias("key"))
    unique_rows = documents.select(key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return unique_rows.join(keys_to_keep, "key", "left_semi").select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle's words are joined by single spaces, and
    shingles are weighted by frequency. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    block = TextBlock(texts, fold_case=True)
    words = block.words(NON_SPACE)
    normalized = b" ".join(block.raw.split())
    word_starts = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    short_text_starts = words.offsets[:-1][
        (words.counts > 0) & (words.counts < shingle_words)
    ]
    starts = np.concatenate([words.window_starts(shingle_words), short_text_starts])
    text_indices = words.owners[starts]
    ends = np.minimum(starts + shingle_words, words.offsets[text_indices + 1])
    shingles = map(
        normalized.__getitem__,
        map(slice, word_starts[starts].tolist(), (word_starts[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    byte_counts = [
        np.bincount(256 * text_indices + column, minlength=256 * len(texts))
        for column in byte_columns
    ]
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in byte_counts]
    )
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return edges that form the same connected components as all fingerprint pairs within the radius.

    The input is a staged table of distinct ``fingerprint`` values. Each task contracts its pairs into star graphs, so
    a large cluster of near duplicates never emits all of its pairs.
    """

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for left, right in zip(batch["members"], batch["others"], strict=True):
                yield _find_pairs_within_radius(
                    left.values.to_numpy(), right.values.to_numpy(), settings.radius
                )

    tiles = stage(split_into_tiles(fingerprints, settings))
    n_tasks = get_task_count(fingerprints.sparkSession)
    tile_members = tiles.select("tile", "members")
    pairs = build_tile_pairs(tiles, settings.radius).repartition(
        n_tasks, "tile", "other_tile"
    )
    joined = (
        pairs.join(tile_members, "tile")
        .join(tile_members.toDF("other_tile", "others"), "other_tile")
        .coalesce(n_tasks)
    )
    return joined.select("members", "others").mapInArrow(
        lambda batches: contract_edges(iter_matches(batches)), EDGE_SCHEMA
    )


def build_group_masks(n_fingerprints: int, settings: SimHashConfig) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius are equal under at least one mask.

    With the 64 bits split into blocks, at most ``radius`` blocks can differ, so one mask excludes each combination of
    that many blocks. More blocks mean more masks but smaller groups; the block count with the lowest estimated cost
    for ``n_fingerprints`` is used.
    """

    def estimate_cost(block_count: int) -> float:
        key_cardinality = 2 ** (64 * (block_count - settings.radius) // block_count)
        return math.comb(block_count, settings.radius) * max(
            n_fingerprints / key_cardinality, settings.group_rows
        )

    n_blocks = min(range(settings.radius + 1, settings.radius + 5), key=estimate_cost)
    if n_fingerprints <= estimate_cost(n_blocks):
        return [0]
    bits = [*(1 << bit for bit in range(63)), -(1 << 63)]
    block_masks = [sum(bits[block::n_blocks]) for block in range(n_blocks)]
    return [
        sum(selected)
        for selected in combinations(block_masks, n_blocks - settings.radius)
    ]


def split_into_tiles(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return one row per ``tile`` with its ``group``, its fingerprints (``members``) and their popcount range."""
    n_fingerprints = fingerprints.count()
    n_groups = max(math.ceil(n_fingerprints / settings.group_rows), 1)
    group_ids = [
        mask_index * n_groups
        + pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_groups))
        for mask_index, mask in enumerate(build_group_masks(n_fingerprints, settings))
    ]
    exploded = fingerprints.select(
        explode(array(*group_ids)).alias("group"),
        bit_count("fingerprint").alias("ones"),
        "*",
    )
    ordered = exploded.orderBy("group", "ones", "fingerprint").withColumn(
        "place", monotonically_increasing_id()
    )
    tiles = ordered.groupBy(
        "group", expr(f"place div {settings.tile_rows}").alias("run")
    ).agg(
        F.min("place").alias("tile"),
        F.min("ones").alias("fewest_ones"),
        F.max("ones").alias("most_ones"),
        collect_list("fingerprint").alias("members"),
    )
    return coalesce_by_row_count(tiles, n_fingerprints * len(group_ids))


def build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair each ``tile`` with itself and with every later ``other_tile`` in its group that could contain a match."""
    left = tiles.select("group", "tile", "most_ones")
    right = tiles.select("group", col("tile").alias("other_tile"), "fewest_ones")
    is_candidate = (col("tile") <= col("other_tile")) & (
        col("fewest_ones") - col("most_ones") <= radius
    )
    return (
        skew_join(left, right, ["group"], many_to_many=True)
        .where(is_candidate)
        .select("tile", "other_tile")
    )


def _with_component_roots(documents: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and ``root``, the minimum fingerprint in its component."""
    fingerprint = make_text_udf(
        lambda texts: compute_fingerprints(texts, settings.shingle_words), "bigint"
    )("text")
    hashed = stage(documents.withColumn("fingerprint", fingerprint).drop("text"))
    distinct_fingerprints = stage(
        coalesce_by_row_count(hashed.select("fingerprint").distinct(), hashed.count())
    )
    roots = find_connected_components(
        find_fingerprint_edges(distinct_fingerprints, settings)
    )
    with_roots = skew_join(
        hashed, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return stage(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return the pairs within the radius as a (2, n) array. ``left`` is processed in batches to fit the CPU cache."""
    match_indices = []
    for start in range(0, len(left), _COMPARE_BATCH_ROWS):
        diff_bits = (left[start : start + _COMPARE_BATCH_ROWS, None] ^ right).view(
            np.uint64
        )
        match_indices.append(
            start * len(right) + np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        )
    left_indices, right_indices = np.divmod(np.concatenate(match_indices), len(right))
    pairs = np.stack([left[left_indices], right[right_indices]])
    return pairs[:, pairs[0] != pairs[1]]
