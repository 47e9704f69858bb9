"""Test bonus allocation with worked examples and check persisted payroll outputs. All employees are fictional."""

from datetime import date

import pytest

from caretally.plans import payroll
from caretally.plans.payroll.bonuses import allocate_bonus, location_shares
from caretally.sources.csv_files import write_csv
from caretally.sources.numbered import VersionedTable
from caretally.sources.tables import read_table
from tests.support import (
    get_data_file_mtimes,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)
PERSON = {"first_name": "Ann", "last_name": "Ash"}


def make_payroll_line(
    location_id, pay_code, scheduled_hours, clocked_hours, period_start=JUNE
):
    hours = {"scheduled_hours": scheduled_hours, "hours_rounded": clocked_hours}
    return (
        PERSON
        | hours
        | {
            "period_start": period_start,
            "location_id": location_id,
            "pay_code": pay_code,
        }
    )


def make_award(facility, bonus_type, amount):
    award_fields = {
        "facility": facility,
        "bonus_type": bonus_type,
        "total_amount": amount,
    }
    return {"full_name": "Ann Ash", "effective_date": JUNE} | award_fields


@pytest.fixture
def bonus_dir(tmp_path):
    hours = [
        make_payroll_line("S1", "Regular", 5, 5),
        make_payroll_line("S2", "CALL", 6, 0),
        make_payroll_line("S3", "Bonus", 0, 9),
    ]
    return write_tables(
        tmp_path / "in", pay_hours=hours, staff_bonus=[PERSON | {"bonus": 250}]
    )


def test_bonus_allocation_uses_rounded_percentages_and_rounds_half_to_even(
    spark, bonus_dir
):
    result_df = payroll.bonus_allocation_by_hours(spark, bonus_dir)
    assert collect_sorted_rows(
        result_df,
        "location_id",
        "location_hours",
        "location_percentage",
        "bonus_distributed",
    ) == [
        ("S1", 5, 45.45, 113.62),
        ("S2", 6, 54.55, 136.38),
    ]


def test_bonus_allocation_matches_hand_calculated_values(spark, tmp_path):
    # Per employee: (bonus, [(pay code, scheduled hours, clocked hours, expected allocation) for each location]).
    employees = {
        "A": (150, [("Regular", 0, 4, 60), ("CALL", 3, 0, 45), ("Regular", 0, 3, 45)]),
        "B": (200, [("CALL", 7, 0, 93.34), ("Regular", 0, 8, 106.66)]),
        "C": (100, [("Regular", 4, 4, 100)]),
        "D": (
            250,
            [("Regular", 5, 5, 113.62), ("CALL", 6, 0, 136.38), ("Bonus", 0, 0, None)],
        ),
        "E": (180, [("Regular", 6, 6, 98.19), ("CALL", 5, 0, 81.81)]),
        "F": (120, [("Regular", 6, 6, 120)]),
        "G": (160, [("CALL", 4, 0, 58.18), ("Regular", 0, 7, 101.82)]),
        "H": (140, [("CALL", 7, 7, 140)]),
    }
    lines = [
        (name, f"S{n}", *location)
        for name, (_, locations) in employees.items()
        for n, location in enumerate(locations)
    ]
    data_dir = write_tables(
        tmp_path,
        pay_hours=[
            make_payroll_line(*line_args) | {"last_name": name}
            for name, *line_args, _ in lines
        ],
        staff_bonus=[
            PERSON | {"last_name": name, "bonus": bonus}
            for name, (bonus, _) in employees.items()
        ],
    )
    result_df = payroll.bonus_allocation_by_hours(spark, data_dir)
    expected = [
        (name, location_id, allocation)
        for name, location_id, *_, allocation in lines
        if allocation
    ]
    assert (
        collect_sorted_rows(result_df, "last_name", "location_id", "bonus_distributed")
        == expected
    )


def test_rerun_overwrites_contribution_report(spark, bonus_dir, tmp_path):
    payroll.bonus_allocation_by_hours(spark, bonus_dir, str(tmp_path))
    result_df = payroll.bonus_allocation_by_hours(
        spark, bonus_dir, str(tmp_path), excluded_codes=["Call", "REGULAR"]
    )
    report_df = spark.read.csv(str(tmp_path / "contribution_report"), header=True)
    assert report_df.columns == result_df.columns[:7]
    assert collect_sorted_rows(report_df) == [
        ("Ann", "Ash", "2024-06", "S3", "9.0", "9.0", "100.0")
    ]


def test_allocate_bonus_supports_month_as_join_key(spark, table, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pay_hours=[
            make_payroll_line("S1", None, 0, 1),
            make_payroll_line("S1", None, 0, 1, JULY),
        ],
    )
    schema = "first_name string, last_name string, month string, bonus double"
    bonuses_df = table([("Ann", "Ash", "2024-07", 80.0)], schema)
    allocated_df = allocate_bonus(
        location_shares(read_table(spark, data_dir, "pay_hours")),
        bonuses_df,
        bonuses_df.columns[:3],
    )
    assert collect_sorted_rows(allocated_df, "month", "bonus_distributed") == [
        ("2024-06", None),
        ("2024-07", 80),
    ]


def test_awards_with_null_facility_are_split_across_locations_without_awards(
    spark, tmp_path
):
    hours = [
        make_payroll_line("S1", "CALL", 2, 0),
        make_payroll_line("S2", "Regular", 4, 4),
        make_payroll_line("S3", "Regular", 6, 6),
    ]
    awards = [
        make_award("S1", "Retention", 100),
        make_award(None, "Incentive", 300),
        make_award(None, "Relocation", 200),
    ]
    result_df = payroll.facility_bonus_distribution(
        spark, write_tables(tmp_path, pay_hours=hours, facility_bonus=awards)
    )
    assert [
        (row.location_id, row.bonus_type, row.bonus_distributed)
        for row in result_df.collect()
    ] == [
        ("S2", "Incentive", 150),
        ("S2", "Relocation", 100),
        ("S3", "Incentive", 150),
        ("S3", "Relocation", 100),
        ("S1", "Retention", 100),
    ]


@pytest.mark.parametrize(
    ("split_each_award", "paid"),
    [(False, [25, 25, 75, 75]), (True, [50, 50, 150, 150])],
)
def test_same_type_awards_share_divisor_unless_split_individually(
    spark, tmp_path, split_each_award, paid
):
    hours = [
        make_payroll_line("S1", "Regular", 0, 1),
        make_payroll_line("S2", "Regular", 0, 1),
    ]
    awards = [make_award(None, "Quality", 100), make_award(None, "Quality", 300)]
    data_dir = write_tables(tmp_path, pay_hours=hours, facility_bonus=awards)
    result_df = payroll.facility_bonus_distribution(spark, data_dir, split_each_award)
    assert sorted(row.bonus_distributed for row in result_df.collect()) == paid


def test_month_end_close_resumes_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "case_labels"):
        payroll.location_monthly_cost(spark, awkward_dir, str(tmp_path))
    committed_mtimes = get_data_file_mtimes(tmp_path)
    assert (
        payroll.location_monthly_cost(spark, awkward_dir, str(tmp_path))
        .where("overtime_hours <> 0")
        .count()
        > 0
    )
    assert (
        committed_mtimes
        and committed_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )


def test_failed_update_preserves_previous_table_version(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "version=2"):
        payroll.hours_update_delete(spark, awkward_dir, str(tmp_path))
    stored_df = VersionedTable(spark, str(tmp_path / "pay_hours")).read()
    assert stored_df.count() == read_table(spark, awkward_dir, "pay_hours").count()


def test_deduplicate_hours_export_removes_only_duplicates(spark, tmp_path):
    special_pay_code = ' "a",\r\nb\\ '
    hours = [
        make_payroll_line("S1", special_pay_code, 1, None),
        make_payroll_line("S1", special_pay_code, 1, float("nan")),
        make_payroll_line("", None, 1, 2),
    ]
    write_csv(
        read_table(spark, write_tables(tmp_path, pay_hours=hours), "pay_hours"),
        str(tmp_path / "export"),
    )
    result_df = payroll.deduplicate_hours_export(
        spark, str(tmp_path / "export"), str(tmp_path)
    )
    assert collect_sorted_rows(result_df, "location_id", "pay_code", "copies") == [
        (None, None, 1),
        ("S1", special_pay_code, 2),
    ]
