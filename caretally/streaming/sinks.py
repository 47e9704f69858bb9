"""Streaming sinks that neither lose nor duplicate output on restart.

``trigger_interval`` is the time between micro-batches of a long-running query, such as ``"1 minute"``. Without it
the query processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from caretally.operators.ranking import get_latest_records
from caretally.sources.numbered import AppendTable, VersionedTable

# Spark's default on-heap state store is limited by executor memory, so use RocksDB. Each setting applies
# only if the session has not already set it.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_append_sink(
    stream_df: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table."""
    return _start(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", target_dir),
        checkpoint_dir,
        trigger_interval,
    )


def start_foreach_batch_sink(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its 1-based number. A batch may be replayed after a restart.

    Each batch is fully materialized first. Stateful operators need this to commit their state, and it
    lets ``write_batch`` read the rows multiple times or not at all.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.count()
            write_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(stream_df.sparkSession, writer, checkpoint_dir, trigger_interval)


class UpsertTable:
    """A merge-on-read table for streaming upserts, where the cost of writing a batch is independent of table size.

    Each batch is appended alongside the latest snapshot, and reads return the row with the highest
    ``version`` for each key. Every ``fold_every`` batches, the updates are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: str,
        fold_every: int = 16,
    ):
        self._keys = keys
        self._version = version
        self._fold_every = fold_every
        self._snapshots = VersionedTable(spark, f"{folder}/snapshots", schema)
        self._updates = AppendTable(spark, f"{folder}/updates", schema)

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        self._snapshots.write_once(initial_df, 0)

    def merge(self, batch_df: DataFrame, batch_number: int) -> None:
        """Upsert a batch. The write is atomic and idempotent."""
        self._updates.write_once(batch_df, batch_number)
        if batch_number % self._fold_every == 0:
            self.fold()

    def fold(self) -> DataFrame:
        """Compact the current rows into a snapshot and return it."""
        self._snapshots.write_once(self.read(), max(self._updates.numbers(), default=0))
        return self._snapshots.read()

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        snapshot_version = max(self._snapshots.numbers(), default=None)
        updates_df = self._updates.read(
            [
                batch_number
                for batch_number in self._updates.numbers()
                if batch_number > (snapshot_version or 0)
            ]
        )
        combined_df = (
            updates_df
            if snapshot_version is None
            else self._snapshots.read(snapshot_version).unionByName(updates_df)
        )
        return get_latest_records(combined_df, self._keys, [self._version])


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    defaults = {
        name: value
        for name, value in ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    # A query copies the session config on start, so the config can be restored immediately afterwards.
    try:
        for name, value in defaults.items():
            spark.conf.set(name, value)
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for name in defaults:
            spark.conf.unset(name)
