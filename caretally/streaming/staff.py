"""Replication of the staff table from the personnel system's change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caretally.plans.staff.changes import STAFF_CHANGE_LOG
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.tables import read_table
from caretally.streaming.replay import DEFAULT_NUM_BATCHES, replay
from caretally.streaming.sinks import UpsertTable, start_foreach_batch_sink

_REPLICA_SCHEMA = """
    staff_id bigint, department string, location_id string, job_title string, salary decimal(12,2),
    is_deleted boolean, last_seq bigint
"""


def replica_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the replica table. Deletes are kept as tombstones so that a late, older change cannot undo them."""
    return UpsertTable(
        spark,
        f"{folder}/staff_replica",
        _REPLICA_SCHEMA,
        STAFF_CHANGE_LOG.keys,
        "last_seq",
    )


def start_replica(
    changes_df: DataFrame,
    folder: str,
    staff_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream with the ``staff_changes`` schema into a replica initialized from ``staff_df``."""
    replica = replica_table(staff_df.sparkSession, folder)
    replica.start_from(STAFF_CHANGE_LOG.snapshot_states(staff_df))

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        replica.merge(STAFF_CHANGE_LOG.newest(batch_df), batch_number)

    return start_foreach_batch_sink(
        STAFF_CHANGE_LOG.change_states(changes_df),
        upsert_batch,
        f"{folder}/checkpoint",
        trigger_interval,
    )


def stream_staff_replica(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a replica of the staff table from CDC events that may be late, duplicated or out of order."""
    folder = resolve_output_folder(spark, "stream_staff_replica", output_dir)
    staff_df = read_table(spark, data_dir, "staff")
    changes_df = read_table(spark, data_dir, "staff_changes")
    replay(
        changes_df,
        "captured_at",
        f"{folder}/inbox",
        lambda stream_df: start_replica(stream_df, folder, staff_df),
        waves,
    )
    return replica_table(spark, folder).fold()
