"""Sync staff snapshots and history tables with the HR system's change data capture (CDC) log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caretally.functions.temporal import timestamp_literal
from caretally.operators.changes import ChangeLog, split_by_arrival_time
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.incremental import Scd2Table
from caretally.sources.numbered import VersionedTable
from caretally.sources.parquet import write_table
from caretally.sources.tables import read_table

STAFF_CHANGE_LOG = ChangeLog(
    keys=("staff_id",), values=("department", "location_id", "job_title", "salary")
)

# A commit timestamp (datetime or ISO string) or a change log sequence number.
AsOfPoint = datetime | str | int


def staff_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each person's latest values into the stored staff table, ignoring deletes and keeping no history."""
    staff, changes = _read_staff_and_changes(spark, data_dir)
    target = VersionedTable(
        spark, f"{resolve_output_folder(spark, 'staff_upsert', output_dir)}/staff"
    )
    current_df = target.read_or_start(
        staff.select(*STAFF_CHANGE_LOG.keys, *STAFF_CHANGE_LOG.values)
    )
    return target.publish(STAFF_CHANGE_LOG.upsert(current_df, changes))


def staff_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all inserts, updates and deletes from the change log and publish the resulting staff table."""
    target = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, 'staff_apply_changes', output_dir)}/staff",
    )
    return target.publish(
        STAFF_CHANGE_LOG.apply(*_read_staff_and_changes(spark, data_dir))
    )


def staff_history_scd2(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_ends: Sequence[str] = ("2024-07-01",),
    buckets: int = 8,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each person's department, location, title and salary.

    The change log is split by capture time at ``batch_ends`` and merged into the stored history batch by batch.
    The result does not depend on the batch boundaries, even with late-arriving changes.
    """
    staff, changes = _read_staff_and_changes(spark, data_dir)
    history = Scd2Table(
        staff,
        resolve_output_folder(spark, "staff_history_scd2", output_dir),
        STAFF_CHANGE_LOG,
        buckets,
    )
    for batch in split_by_arrival_time(changes, "captured_at", batch_ends):
        history.merge(batch)
    return history.read()


def get_staff_as_of(
    staff: DataFrame, changes: DataFrame, points: Sequence[AsOfPoint]
) -> DataFrame:
    """Return a staff snapshot as of each point. Points must be all timestamps or all sequence numbers."""
    is_sequence_number = [isinstance(point, int) for point in points]
    if all(is_sequence_number):
        return STAFF_CHANGE_LOG.as_of(
            staff,
            changes,
            STAFF_CHANGE_LOG.sequence,
            [lit(point).cast("long") for point in points],
        )
    if any(is_sequence_number):
        raise ValueError("Give either times or change numbers, not both.")
    return STAFF_CHANGE_LOG.as_of(
        staff,
        changes,
        STAFF_CHANGE_LOG.time,
        [timestamp_literal(point) for point in points],
    )


def staff_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    points: Sequence[AsOfPoint] = ("2024-04-01", "2024-07-01", "2024-10-01"),
    restore: AsOfPoint = "2024-07-01",
) -> DataFrame:
    """Return point-in-time staff snapshots, and publish the snapshot at ``restore`` as ``restored_staff``."""
    staff, changes = _read_staff_and_changes(spark, data_dir)
    restored_table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, 'staff_as_of', output_dir)}/restored_staff",
    )
    restored_table.publish(get_staff_as_of(staff, changes, [restore]).drop("as_of"))
    return get_staff_as_of(staff, changes, points)


def write_staff_changes(
    old: DataFrame, new: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Diff two staff snapshots and write the resulting inserts, updates and deletes to ``staff_changes``."""
    folder = resolve_output_folder(old.sparkSession, "write_staff_changes", output_dir)
    return write_table(STAFF_CHANGE_LOG.diff(old, new), f"{folder}/staff_changes")


def _read_staff_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "staff"), read_table(
        spark, data_dir, "staff_changes"
    )
