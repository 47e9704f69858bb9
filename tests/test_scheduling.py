"""Test shift reconciliation and publishing with worked examples. All employees are fictional."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from caretally.plans import scheduling
from tests.support import collect_sorted_rows, write_tables


def make_shift(shift_id, start_day, start_time, end_day, end_time, pay_code="Callback"):
    return {
        "shift_id": shift_id,
        "first_name": "Ann",
        "last_name": "Ash",
        "location_id": "S1",
        "shift_start_date": date(2025, 5, start_day),
        "shift_start_time": start_time,
        "shift_end_date": date(2025, 5, end_day),
        "shift_end_time": end_time,
        "pay_code": pay_code,
    }


def make_case(case_id, day, start_time, end_time):
    time_fields = {
        "service_date": date(2025, 5, day),
        "start_time": start_time,
        "end_time": end_time,
    }
    return {"case_id": case_id, "provider": "Ann Ash", "facility": "S1"} | time_fields


@pytest.fixture
def roster_dir(tmp_path):
    shifts = [
        make_shift(1, 19, "07:00", 20, "07:00"),
        make_shift(2, 21, "08:00", 21, "16:00", "Bonus"),
    ]
    cases = [
        make_case(10, 20, "00:55", "07:00"),
        make_case(20, 21, "08:00", "09:00"),
        make_case(30, 20, "23:00", "01:00"),
    ]
    return write_tables(tmp_path / "in", shifts=shifts, patient_cases=cases)


def test_case_is_overtime_for_each_non_containing_shift(spark, roster_dir):
    report_df = scheduling.working_hours_report(spark, roster_dir)
    assert [
        (row.case_id, row.shift_id, row.work_type) for row in report_df.collect()
    ] == [
        (10, 1, "Callback"),
        (10, 2, "Overtime"),
        (30, 1, "Callback"),
        (30, 2, "Overtime"),
        (20, 1, "Overtime"),
    ]


def test_pair_report_counts_hours_per_shift_and_case_report_counts_them_once(
    spark, tmp_path
):
    shifts = [
        make_shift(day, day, "07:00", day + 1, "07:00") for day in (17, 19, 21, 23)
    ]
    cases = [
        make_case(case_id, 20, "00:55", "06:27") | {"worked_hours": 5.3}
        for case_id in range(3)
    ]
    cases.append(make_case(3, 20, "01:00", "03:00") | {"worked_hours": 2.0})
    data_dir = write_tables(tmp_path, shifts=shifts, patient_cases=cases)
    pair_totals, case_totals = (
        collect_sorted_rows(
            job(spark, data_dir)
            .groupBy("work_type")
            .agg(count("*"), F.round(F.sum("worked_hours"), 1))
        )
        for job in (scheduling.working_hours_report, scheduling.working_hours_by_case)
    )
    assert pair_totals == [("Callback", 4, 17.9), ("Overtime", 12, 53.7)]
    assert case_totals == [("Callback", 4, 17.9)]


def test_overnight_case_matches_ended_shift_unless_roll_overnight_is_set(
    spark, roster_dir
):
    assert collect_sorted_rows(
        scheduling.callback_work(spark, roster_dir), "case_id"
    ) == [(10,), (30,)]
    assert collect_sorted_rows(
        scheduling.callback_work(spark, roster_dir, roll_overnight=True), "case_id"
    ) == [(10,)]


def test_hours_by_case_counts_each_case_once_and_excludes_bonus_shift_cases(
    spark, roster_dir
):
    labelled_df = scheduling.working_hours_by_case(spark, roster_dir)
    assert collect_sorted_rows(labelled_df, "case_id", "shift_id", "work_type") == [
        (10, 1, "Callback"),
        (30, None, "Overtime"),
    ]


def test_hours_by_case_avoids_join_explosion_on_skewed_day(spark, tmp_path):
    ids = range(60_000)
    shifts = [
        make_shift(shift_id, 20, "07:00", 20, f"1{shift_id % 10}:00")
        for shift_id in ids
    ]
    data_dir = write_tables(
        tmp_path,
        shifts=shifts,
        patient_cases=[make_case(n, 20, "08:00", "14:30") for n in ids],
    )
    assert collect_sorted_rows(
        scheduling.working_hours_by_case(spark, data_dir).groupBy("shift_id").count()
    ) == [(5, len(ids))]
