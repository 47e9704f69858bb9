"""Test incremental loads, backfills, compaction and approximate statistics for payment messages."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from caretally.plans import payments
from caretally.plans.payments.loading import (
    backfill_payment_days,
    load_new_payments,
    load_payment_days,
)
from caretally.sources.maintenance import compact, overwrite_day_partitions
from caretally.sources.tables import SCHEMAS, read_table
from tests.support import (
    get_data_file_mtimes,
    collect_sorted_rows,
    get_sample_dir,
    stopping_at,
    write_tables,
)


def make_message(message_id, posted_day, enqueued_day):
    posted_at = datetime(2024, 3, posted_day, 2)
    enqueued_at = datetime(2024, 3, enqueued_day, 2, 30, 0, 7)
    return message_id, None, None, None, posted_at, enqueued_at, Decimal("1.00"), None


@pytest.fixture
def events(table):
    """Return two messages for each of three posting dates: one on time (and duplicated), one a day late."""
    on_time_rows = [make_message(day, day, day) for day in (9, 10, 11)]
    late_rows = [make_message(100 + day, day, day + 1) for day in (9, 10, 11)]
    return table(on_time_rows * 2 + late_rows, SCHEMAS["payment_events"])


def test_failure_before_watermark_update_does_not_lose_or_duplicate_rows(
    events, tmp_path, monkeypatch
):
    load_new_payments(events.where("day(enqueued_at) <= 10"), str(tmp_path))
    first_run_mtimes = get_data_file_mtimes(tmp_path)
    with stopping_at(monkeypatch, "control"):
        load_new_payments(events.where("day(enqueued_at) <= 11"), str(tmp_path))
    loaded_df = load_new_payments(events, str(tmp_path))
    assert collect_sorted_rows(loaded_df, "message_id", "load_run") == [
        (9, 1),
        (10, 1),
        (11, 2),
        (109, 1),
        (110, 2),
        (111, 2),
    ]
    assert first_run_mtimes.items() < get_data_file_mtimes(tmp_path).items()


def test_backfill_is_idempotent_and_overwrites_only_partitions_in_range(
    events, tmp_path
):
    load_payment_days(events, str(tmp_path / "days"))
    out_of_range_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if "2024-03-10" not in path
    }
    for _ in range(2):
        stored_df = backfill_payment_days(
            events, str(tmp_path / "days"), date(2024, 3, 10), date(2024, 3, 10)
        )
    expected = [(9, "first"), (10, "backfill"), (11, "first"), (110, "backfill")]
    assert collect_sorted_rows(stored_df, "message_id", "loaded_by") == expected
    assert out_of_range_mtimes.items() < get_data_file_mtimes(tmp_path).items()


@pytest.mark.parametrize(
    ("day", "complaint"),
    [(date(2024, 3, 9), "outside"), (date(2024, 3, 10), "no replacement")],
)
def test_backfill_with_mismatched_date_range_fails_without_writing(
    events, table, tmp_path, day, complaint
):
    load_payment_days(events, str(tmp_path / "days"))
    original_mtimes = get_data_file_mtimes(tmp_path)
    replacement_df = table([(1, day)], "message_id bigint, posted_on date")
    with pytest.raises(ValueError, match=complaint):
        overwrite_day_partitions(
            replacement_df,
            str(tmp_path / "days"),
            "posted_on",
            "message_id",
            date(2024, 3, 10),
        )
    assert get_data_file_mtimes(tmp_path) == original_mtimes


def test_backfill_optionally_clears_partitions_missing_from_source(events, tmp_path):
    table_path = str(tmp_path / "days")
    remaining_df = events.where("day(posted_at) <> 10")
    load_payment_days(events, table_path)
    for _ in range(2):
        stored_df = backfill_payment_days(
            remaining_df, table_path, date(2024, 3, 10), empty_missing_days=True
        )
    assert collect_sorted_rows(stored_df, "message_id") == [(9,), (11,), (111,)]


def test_compaction_preserves_rows_and_source_files(spark, tmp_path):
    original_df = read_table(spark, get_sample_dir("sf0.01"), "payment_events")
    source_dir = tmp_path / "fragments"
    original_df.repartition(30).write.parquet(str(source_dir))
    original_mtimes = get_data_file_mtimes(source_dir)
    compacted_df = payments.compact_payments(
        spark, str(source_dir), str(tmp_path / "out"), target_file_bytes=300_000
    )
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(original_df)
    assert get_data_file_mtimes(source_dir) == original_mtimes
    report = spark.read.parquet(str(tmp_path / "out" / "compaction_report")).first()
    assert report.files_before == 30
    assert 150_000 < report.bytes_after / report.files_after <= 300_000


def test_compaction_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="apart from"):
        compact(spark, str(tmp_path / "table"), str(tmp_path), "id bigint")


def test_approx_quartiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(4)
    amounts_by_carrier = {
        carrier: sorted(
            Decimal(rng.randrange(-5000, 10**6)) / 100 for _ in range(count)
        )
        for carrier, count in (("large", 60_000), (None, 7), ("single", 1))
    }
    carrier_amount_pairs = [
        (carrier, amount)
        for carrier, values in amounts_by_carrier.items()
        for amount in [*values, None]
    ]
    rows = [
        {"message_id": n, "carrier": carrier, "amount": amount}
        for n, (carrier, amount) in enumerate(carrier_amount_pairs)
    ]
    data_dir = write_tables(tmp_path, payment_events=rows + rows[:9000])
    actual = payments.payment_approx_quartiles(spark, data_dir).collect()
    assert {row.carrier: row.amount_count for row in actual} == {
        name: len(values) for name, values in amounts_by_carrier.items()
    }
    for carrier, count, *estimates in actual:
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates, strict=True):
            ranks = [
                rank
                for rank, amount in enumerate(amounts_by_carrier[carrier], start=1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_duplicate_json_keys_and_type_mismatches_do_not_fail_job(spark, tmp_path):
    # Synthetic message body with a duplicate key and values that do not fit their column types.
    body = '{"tags": {"channel": "fax", "channel": "post", "n": [1]}, "adjustments": [{"code": "J1", "amount": 1e30}]}'
    data_dir = write_tables(tmp_path, payment_events=[{"message_id": 1, "body": body}])
    assert collect_sorted_rows(
        payments.remittance_tag_maps(spark, data_dir), "channel"
    ) == [("fax",)]
    assert collect_sorted_rows(
        payments.remittance_adjustment_lines(spark, data_dir), "code", "adjustment"
    ) in ([], [("J1", None)])
