"""Tests for late data, duplicate delivery and restart recovery in the streaming jobs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from caretally import streaming
from caretally.sources.tables import SCHEMAS
from caretally.specs import load_sql, get_job_sql
from caretally.streaming.payments import start_daily_close, start_deduplication
from caretally.streaming.replay import process_available_and_stop
from caretally.streaming.sinks import ROCKSDB_STATE_STORE_CONF, UpsertTable
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    stopping_at,
    write_tables,
)


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a function that appends (id, day, hour) messages to a stream and runs a query on all available data."""

    def append_and_process(start_query, *messages):
        event_times = [
            (message_id, datetime(2024, 3, day, hour))
            for message_id, day, hour in messages
        ]
        rows = [
            (message_id, None, None, None, timestamp, timestamp, Decimal(1), None)
            for message_id, timestamp in event_times
        ]
        table(rows, SCHEMAS["payment_events"]).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        stream_df = spark.readStream.schema(SCHEMAS["payment_events"]).parquet(
            str(tmp_path / "inbox")
        )
        query = start_query(stream_df, str(tmp_path))
        process_available_and_stop(query)
        return query

    return append_and_process


def test_drops_redelivered_message_after_state_eviction(spark, deliver, tmp_path):
    deliver(start_deduplication, (1, 1, 0), (1, 1, 0), (2, 9, 0))
    query = deliver(start_deduplication, (1, 1, 0), (2, 9, 0), (3, 9, 0))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "payments")), "message_id"
    ) == [(1,), (2,), (3,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert [
        spark.conf.get(conf_key, None) for conf_key in ROCKSDB_STATE_STORE_CONF
    ] == [None, None]


def test_duplicate_burst_is_filtered_before_state_store(deliver):
    query = deliver(start_deduplication, *[(1, 1, 0)] * 20_000)
    state_operator = query.recentProgress[0].stateOperators[0]
    assert state_operator.numRowsUpdated == 1
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 100


def test_daily_close_emits_once_after_watermark_and_ignores_late_data(
    spark, deliver, tmp_path
):
    def read_closed_days():
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "daily_payments")),
            "posted_on",
            "message_count",
        )

    deliver(start_daily_close, (1, 10, 2), (2, 11, 20))
    assert read_closed_days() == []
    deliver(start_daily_close, (3, 10, 23), (3, 10, 23), (4, 12, 0))
    assert read_closed_days() == [(date(2024, 3, 10), 2)]
    query = deliver(start_daily_close, (5, 10, 23))
    assert read_closed_days() == [(date(2024, 3, 10), 2)]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2, 2]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_closed_days_include_all_on_time_messages(spark, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else get_sample_dir("sf0.01")
    totals_by_day = {
        day: totals
        for day, *totals in streaming.stream_late_payments(spark, data_dir).collect()
    }
    for bounds in run_sql(load_sql("closed_day_bounds"), data_dir).to_pylist():
        message_count, amount_received = totals_by_day.pop(bounds["posted_on"], (0, 0))
        assert bounds["least_count"] <= message_count <= bounds["greatest_count"]
        assert (
            bounds["least_received"] <= amount_received <= bounds["greatest_received"]
        )
    assert not totals_by_day


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        (streaming.stream_remittance_decode, "dead_letter/batch=2"),
        (streaming.stream_hourly_payments, "updates/batch=2"),
        (streaming.stream_location_revenue, "location_revenue/version=3"),
        (streaming.stream_staff_replica, "updates/batch=2"),
        (streaming.stream_file_ingest, "raw_awards/batch=2"),
    ],
)
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, stop
):
    with stopping_at(monkeypatch, stop):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), get_job_sql(job), awkward_dir
    )


def test_written_but_uncommitted_batch_is_not_double_counted(
    spark, awkward_dir, tmp_path
):
    job = streaming.stream_location_revenue
    job(spark, awkward_dir, str(tmp_path), target_lag="1 second", waves=2)
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / commit_file).unlink()
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path), waves=2), get_job_sql(job), awkward_dir
    )


def test_upsert_table_reads_same_rows_before_and_after_compaction(
    spark, table, tmp_path
):
    schema = "key string, version int"
    upsert_table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], "version", fold_every=2
    )
    upsert_table.start_from(table([("a", None), ("b", None)], schema))
    for batch_id, rows in enumerate(
        [[("a", 5)], [("a", 3), ("c", 1)], [("c", 2)]], start=1
    ):
        upsert_table.merge(table(rows, schema), batch_id)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "snapshots" / "version=2"))
    ) == [("a", 5), ("b", None), ("c", 1)]
    assert (
        collect_sorted_rows(upsert_table.read())
        == collect_sorted_rows(upsert_table.fold())
        == [("a", 5), ("b", None), ("c", 2)]
    )


def make_messages(*timestamps):
    timestamp_fields = (
        {"posted_at": timestamp, "enqueued_at": timestamp} for timestamp in timestamps
    )
    return [
        {"message_id": message_id, "amount": Decimal(1)} | fields
        for message_id, fields in enumerate(timestamp_fields)
    ]


def test_pre_epoch_messages_are_not_dropped_as_late(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31),
        datetime(1970, 1, 1),
        datetime(2024, 3, 1),
    ]
    data_dir = write_tables(tmp_path, payment_events=make_messages(*timestamps))
    assert collect_sorted_rows(
        streaming.stream_payment_dedup(spark, data_dir), "posted_at"
    ) == [(timestamp,) for timestamp in timestamps]
    assert collect_sorted_rows(streaming.stream_late_payments(spark, data_dir)) == [
        (timestamp.date(), 1, 1) for timestamp in timestamps[:3]
    ]


def test_replay_delivers_appended_events_and_rejects_backdated_events(spark, tmp_path):
    events = make_messages(*(datetime(2024, 3, day) for day in (10, 11, 12, 13, 14, 1)))

    def replay_and_count(num_events):
        data_dir = write_tables(
            tmp_path / str(num_events), payment_events=events[:num_events]
        )
        return streaming.stream_payment_dedup(
            spark, data_dir, str(tmp_path), waves=2, thin_first=False
        ).count()

    assert [replay_and_count(3), replay_and_count(5)] == [3, 5]
    with pytest.raises(ValueError, match="arrived before"):
        replay_and_count(6)
