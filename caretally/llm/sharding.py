"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot in
round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard moves few other rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from itertools import count, cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from caretally.runtime.literals import literal_table

TABLE_SLOTS = 65_537
# Bounds the size of the broadcast table, regardless of corpus size.
MAX_TABLE_SLOTS = 2_000_003


def make_shard_names(n_shards: int) -> list[str]:
    """Return numbered shard names that remain stable when more shards are added."""
    return [f"shard-{index:05}" for index in range(n_shards)]


def build_lookup_table(shards: Sequence[str], n_slots: int = TABLE_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result depends only on the set of names, not on their order."""
    if not 2 <= n_slots <= MAX_TABLE_SLOTS or any(
        n_slots % n == 0 for n in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_TABLE_SLOTS}, not {n_slots}."
        )
    if not 1 <= len(set(shards)) == len(shards) <= n_slots:
        raise ValueError(
            f"There must be from 1 to {n_slots} shards, with different names."
        )

    permutations = {}
    for shard in sorted(shards):
        offset, stride = divmod(
            int.from_bytes(hashlib.sha256(shard.encode()).digest(), "big"), n_slots - 1
        )
        # Any stride visits every slot because the table size is prime.
        permutations[shard] = count(offset % n_slots, stride + 1)
    shard_by_slot: dict[int, str] = {}
    for shard in islice(cycle(permutations), n_slots):
        shard_by_slot[
            next(
                probe % n_slots
                for probe in permutations[shard]
                if probe % n_slots not in shard_by_slot
            )
        ] = shard
    return [shard_by_slot[slot] for slot in range(n_slots)]


def assign_shards(
    documents: DataFrame,
    shards: Sequence[str],
    key: Column | None = None,
    n_slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by broadcast-joining the lookup table, without a shuffle.

    ``key`` defaults to ``doc_id``, so a document keeps its shard when its text is cleaned, and duplicates and large
    sources are distributed evenly. Rows with a null ID fall back to their text. Equal keys, including nulls, map to
    the same shard.
    """
    lookup_df = literal_table(
        documents.sparkSession,
        enumerate(build_lookup_table(shards, n_slots)),
        "slot bigint, shard string",
    )
    shard_key = coalesce(col("doc_id").cast("string"), "text") if key is None else key
    slotted_df = documents.withColumn(
        "slot", pmod(xxhash64(shard_key), lit(n_slots))
    ).drop("shard")
    return slotted_df.join(
        broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    Large shards are split across multiple files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
