"""Tests for staff change data capture (CDC), SCD Type 2 history and exports."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from caretally.plans import staff
from caretally.plans.staff.changes import STAFF_CHANGE_LOG, get_staff_as_of
from caretally.sources.incremental import Scd2Table, SurrogateKeyRegistry
from caretally.sources.tables import SCHEMAS, read_table
from tests.support import collect_sorted_rows, stopping_at, write_tables

# Dummy secrets for testing only.
KEY, SALT = b"0123456789abcdef", "pinch-of-salt"

COLUMNS = [*STAFF_CHANGE_LOG.keys, *STAFF_CHANGE_LOG.values]


def make_staff_change(change_seq, staff_id, department, operation="U"):
    timestamp = datetime(2024, 1, change_seq)
    return (
        change_seq,
        staff_id,
        operation,
        timestamp,
        timestamp,
        department,
        None,
        None,
        None,
    )


@pytest.fixture
def snapshot(table):
    rows = [(1, "Surgery", None, None, None), (2, "Surgery", None, None, None)]
    return table(
        rows,
        "staff_id bigint, department string, location_id string, job_title string, salary decimal(12,2)",
    )


@pytest.fixture
def log(table):
    return lambda *changes: table(changes, SCHEMAS["staff_changes"])


def test_applying_diff_rebuilds_new_snapshot(spark, awkward_dir):
    old_df = read_table(spark, awkward_dir, "staff")
    new_df = STAFF_CHANGE_LOG.apply(
        old_df, read_table(spark, awkward_dir, "staff_changes")
    )
    rebuilt_df = STAFF_CHANGE_LOG.apply(
        old_df, STAFF_CHANGE_LOG.diff(old_df, new_df).withColumn("change_seq", lit(1))
    )
    assert collect_sorted_rows(rebuilt_df, *COLUMNS) == collect_sorted_rows(
        new_df, *COLUMNS
    )


def test_staff_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df, second_run_df = (
        staff.staff_upsert(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_rows(second_run_df, *COLUMNS) == collect_sorted_rows(
        first_run_df, *COLUMNS
    )


def test_late_change_turns_no_op_update_into_new_version(snapshot, log, tmp_path):
    history = Scd2Table(snapshot, str(tmp_path), STAFF_CHANGE_LOG)
    assert history.merge(log(make_staff_change(5, 1, "Surgery"))).count() == 2
    for _ in range(2):
        merged_df = history.merge(log(make_staff_change(3, 1, "Clinic")))
        assert collect_sorted_rows(
            merged_df, "staff_id", "version_no", "department", "is_current"
        ) == [
            (1, 1, "Surgery", False),
            (1, 2, "Clinic", False),
            (1, 3, "Surgery", True),
            (2, 1, "Surgery", True),
        ]


def test_scd2_merge_recovers_changes_persisted_before_failure(
    snapshot, log, tmp_path, monkeypatch
):
    history = Scd2Table(snapshot, str(tmp_path), STAFF_CHANGE_LOG)
    history.merge(log())
    with stopping_at(monkeypatch, "revisions/batch=2"):
        history.merge(log(make_staff_change(3, 1, "Clinic")))
    current_df = history.merge(log(make_staff_change(4, 2, None, "D"))).where(
        "is_current"
    )
    assert collect_sorted_rows(current_df, "staff_id", "department") == [(1, "Clinic")]


def test_rebuilds_table_as_of_change_sequence_number(snapshot, log):
    snapshots_df = get_staff_as_of(
        snapshot,
        log(make_staff_change(3, 1, "Clinic"), make_staff_change(4, 2, None, "D")),
        [3, 4],
    )
    assert collect_sorted_rows(snapshots_df, "as_of", "staff_id", "department") == [
        (3, 1, "Clinic"),
        (3, 2, "Surgery"),
        (4, 1, "Clinic"),
    ]
    with pytest.raises(ValueError, match="not both"):
        get_staff_as_of(snapshot, log(), [3, "2024-01-04"])


def test_surrogate_keys_are_stable_and_continue_existing_sequence(
    spark, table, tmp_path
):
    registry = SurrogateKeyRegistry(
        spark, str(tmp_path), "name", "key", start=10, step=10
    )
    for names in ("db", "db", "cba"):
        registry.register(table([(name,) for name in [*names, None]], "value string"))
    assert collect_sorted_rows(registry.read(), "key", "name") == [
        (10, "b"),
        (20, "d"),
        (30, "a"),
        (40, "c"),
    ]


def test_scd2_merge_writes_only_changed_keys_until_compaction(
    spark, snapshot, log, tmp_path
):
    history = Scd2Table(snapshot, str(tmp_path), STAFF_CHANGE_LOG, fold_every=2)
    history.merge(log(make_staff_change(3, 7, "Clinic", "I")))
    same_timestamp_delete = (4, *make_staff_change(3, 7, None, "D")[1:])
    assert collect_sorted_rows(
        history.merge(log(same_timestamp_delete)), "staff_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "revisions")), "staff_id"
    ) == [(7,)]
    merged_rows = collect_sorted_rows(
        history.merge(log(make_staff_change(5, 2, "Clinic")))
    )
    assert [row[:3] for row in merged_rows] == [
        (1, 1, "Surgery"),
        (2, 1, "Surgery"),
        (2, 2, "Clinic"),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "history" / "version=3")))
        == merged_rows
    )
    with pytest.raises(ValueError, match="stored by bucket_of_8"):
        Scd2Table(snapshot, str(tmp_path), STAFF_CHANGE_LOG, buckets=3).merge(log())


def test_staff_as_of_writes_selected_snapshot_to_restored_table(spark, tmp_path):
    transfers = [
        (1, "Clinic", datetime(2024, 7, 1)),
        (2, "Office", datetime(2024, 7, 2)),
    ]
    changes = [
        {
            "change_seq": seq,
            "staff_id": 1,
            "op": "U",
            "department": dept,
            "changed_at": ts,
        }
        for seq, dept, ts in transfers
    ]
    data_dir = write_tables(
        tmp_path,
        staff=[{"staff_id": 1, "department": "Surgery"}],
        staff_changes=changes,
    )
    snapshots_df = staff.staff_as_of(spark, data_dir, str(tmp_path))
    assert [
        department
        for _, department in collect_sorted_rows(snapshots_df, "as_of", "department")
    ] == ["Surgery", "Clinic", "Office"]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "restored_staff")), "staff_id", "department"
    ) == [(1, "Clinic")]
