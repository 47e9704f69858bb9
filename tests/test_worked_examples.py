"""Check job output on the small practice dataset against hand-computed results, independent of the reference SQL."""

from datetime import date, datetime
from decimal import Decimal
from math import log, sqrt
from typing import NamedTuple

import pytest

from caretally.jobs import JOBS
from tests.small_practice import TABLES, june_date
from tests.support import sort_rows, collect_sorted_rows, write_tables


class ExpectedRows(NamedTuple):
    """Expected job output, with an optional column selection and row filter to apply before comparing."""

    rows: list[tuple]
    columns: str = ""
    where: str = "true"


def nulls(count):
    return [None] * count


EXPECTED_PAYROLL = {
    "award_reconciliation": ExpectedRows(
        [
            ("2024-06", "Q", 27, 15, 7, 5),
            ("2024-06", "R", 3, 1, 2, 0),
            ("2024-07", "Q", 3, 0, 3, 0),
            (None, "R", 4, 0, 4, 0),
        ]
    ),
    "unallocated_awards": ExpectedRows(
        [
            ("Ann Ash", "S9", "Q", june_date(5), 7, "site_not_worked"),
            ("Bo Groß", None, "R", june_date(5), 2, "no_site_left"),
            ("Ann Ash", None, "Q", date(2024, 7, 5), 3, "no_hours"),
            (None, None, "R", None, 4, "incomplete"),
        ]
    ),
    "awards_write_modes": ExpectedRows(
        [
            ("append", 6, 2, 37, False),
            ("overwrite", 0, 2, 7, False),
            ("ignore", 6, 0, 30, False),
            ("error", 6, 0, 30, True),
        ]
    ),
    "bonus_allocation_to_the_cent": ExpectedRows(
        [
            (1, "S1", -0.33),
            (1, "S2", -0.33),
            (1, "S3", -0.34),
            (2, "S1", 0.34),
            (2, "S2", 0.33),
            (2, "S3", 0.33),
        ],
        "bonus_no location_id bonus_distributed",
    ),
    "hours_pay_code_pivot": ExpectedRows(
        [
            ("Ann", "Ash", "2024-06", 1, 1, None, None, 1),
            ("Bo", "Groß", "2024-06", None, None, None, 2, None),
            ("Cy", "Ash", "2024-06", *nulls(4), 0),
            ("Di", "Ash", "2024-07", *nulls(4), 0),
        ]
    ),
    "hours_rollup": ExpectedRows(
        [(2, *nulls(3), 5, 2), (2, "North", None, None, 2, 3), (3, *nulls(3), 7, 5)],
        where="rolled_up >= 2",
    ),
    "location_contribution": ExpectedRows(
        [("S1", 3, 33.33), ("S2", 3, 33.33), ("S3", 3, 33.33), ("S1", 2, 100)],
        "location_id total_hours location_percentage",
    ),
    "payroll_fact_load": ExpectedRows(
        [
            ("Ann Ash", 1, 1, 1, "Surgery", "matched"),
            *[("Ann Ash", 1, 1, 2, "Clinic", "matched")] * 2,
            ("Ann Ash", None, 1, None, None, "incomplete"),
            ("Bo Groß", 2, 2, None, None, "not_employed"),
            ("Cy Ash", *nulls(4), "ambiguous"),
            ("Di Ash", *nulls(4), "unknown_person"),
        ],
        "full_name hours staff_id version_no department status",
    ),
    "staff_location_lists": ExpectedRows(
        [("S1,S2,S3", ["S1", "S2", "S3"], ["Regular", "call"]), (None, [], ["Bonus"])],
        "site_text site_set pay_codes",
        "first_name IN ('Ann', 'Cy')",
    ),
}
EXPECTED_SCHEDULING = {
    "case_providers": ExpectedRows(
        [(1, 1, "Ann Ash", 4)], "case_id provider_slot full_name page_count"
    ),
    "overlapping_shifts": ExpectedRows([(1, 2, "Ann Ash", 30, False)]),
    "overtime_work": ExpectedRows([(1, 1, "Overtime")], "case_id shift_id work_type"),
    "roster_set_comparison": ExpectedRows(
        [("both", "S2", 1), ("surplus_scheduled", "S2", 2), ("only_paid", "S3", 1)],
        "comparison location_id copies",
        "location_id <> 'S1' AND comparison <> 'either'",
    ),
    "scheduled_vs_paid_hours": ExpectedRows(
        [
            ("Ann Ash", "S1", "2024-06", 8, 1, -7, "both"),
            ("Ann Ash", "S2", "2024-06", 17, 0, -17, "both"),
            ("Ann Ash", "S3", "2024-06", None, 1, 1, "payroll_only"),
            ("Bo Groß", "S1", "2024-06", None, 2, 2, "payroll_only"),
            ("Eve Ash", "S1", "2024-06", 1, None, -1, "shifts_only"),
        ]
    ),
    "trailing_week_hours": ExpectedRows(
        [(1, 2, 24), (2, 2, 24), (3, 3, 25), (4, 2, 1), (5, 1, 1)],
        "shift_id week_shifts week_hours",
    ),
}
EXPECTED_CASES = {
    "case_custom_functions": ExpectedRows(
        [
            (1, 16, 130, 8, 10, 130 / 60, 2, 24),
            (2, 1, -1420, -95, 5, 25, None, None),
            (3, *nulls(7)),
        ]
    ),
    "case_note_patterns": ExpectedRows(
        [
            (
                1,
                True,
                ["1234", "56"],
                ["URGENT \U0001f600", " ", " \n x"],
                "URGENT\U0001f600123456x",
                3,
                "234",
                "56",
                9,
                15,
            )
        ]
    ),
    "cases_error_routing": ExpectedRows(
        [
            (1, "clean", []),
            (2, "rejected", ["unknown_facility", "bad_provider", "bad_hours"]),
            (
                3,
                "rejected",
                [
                    "no_service_date",
                    "unknown_facility",
                    "bad_provider",
                    "bad_time",
                    "bad_hours",
                ],
            ),
        ]
    ),
    "facility_month_coverage": ExpectedRows(
        [
            ("S1", "2024-01", "One", 0, 0),
            ("S1", "2024-06", "One", 1, 2),
            ("S2", "2024-01", "Two", 0, 0),
            ("S2", "2024-06", "Two", 0, 0),
        ]
    ),
    "unbilled_cases": ExpectedRows([(1, True), (3, False)], "case_id account_known"),
}
EXPECTED_CLAIMS = {
    "account_surrogate_keys": ExpectedRows([("A1", 100, 1), ("B2", 101, 1)]),
    "account_visit_sequence": ExpectedRows(
        [
            (1, "A1", date(2024, 1, 1), None, 2, None, "P1", "P1", "P2"),
            (2, "A1", date(2024, 1, 5), 1, 3, 4, "P1", "P1", "P2"),
            (3, "A1", date(2024, 1, 5), 2, None, 0, "P1", "P1", "P2"),
        ]
    ),
    "carrier_pair_comparison": ExpectedRows(
        [(3, "X", None, 2, 22), (4, None, None, 0, None)]
    ),
    "carrier_payment_stats": ExpectedRows(
        [("X", "C", 3, 1, 2, 4, 11, 33, 55 / 3, 22 / sqrt(3))]
    ),
    "claim_payer_check": ExpectedRows(
        [
            (1, "X", 2, True, True, False, False),
            (2, "X", 1, *nulls(4)),
            (3, "X", 0, False, False, True, True),
            (4, None, 0, False, False, True, True),
        ]
    ),
    "claim_payment_ranks": ExpectedRows(
        [
            (4, None, None, 1, 1, 1, 1, 1, 1, 1),
            (2, "X", 11, 1, 1, 1, 1, 2, 2, 2),
            (3, "X", 11, 2, 1, 1, 2, 3, 2, 2),
            (1, "X", 33, 3, 3, 2, 3, 4, 4, 3),
        ]
    ),
    "claims_account_carriers": ExpectedRows(
        [
            (claim_id, carrier, "A1", 1, paid_amount, carrier == "X")
            for claim_id in (1, 2, 3)
            for carrier, paid_amount in (("X", 30), ("Y", -6), (None, 12))
        ]
    ),
    "claims_balance_extremes": ExpectedRows(
        [(3, 1), (1, 2), (2, 3), (4, 4)] * 2, "claim_id place"
    ),
    "claims_column_profile": ExpectedRows(
        [
            ("secondary_code", 19, "string", 4, 1, 1, 1),
            ("total_payments", 12, "double", 4, 3, 0, 2),
        ],
        where="column_name IN ('secondary_code', 'total_payments')",
    ),
    "claims_cube": ExpectedRows(
        [
            (5, None, "C", None, 3, 1, 55),
            (5, *nulls(3), 1, 0, 0),
            (6, *nulls(3), 4, 1, 55),
            (7, *nulls(3), 4, 1, 55),
        ],
        where="rolled_up >= 5",
    ),
    "claims_enriched": ExpectedRows(
        [
            (1, "One", "North", "First", 50),
            (2, "Two", None, "First", 50),
            (4, "One", "North", None, None),
        ],
        "claim_id facility_name market procedure_name list_price",
    ),
    "claims_format_conversion": ExpectedRows(
        [(4, 1, 55, 0)] * 4, "row_count account_count payments differing_rows"
    ),
    "claims_summary_stats": ExpectedRows(
        [
            ("total_payments", 3, 55 / 3, 22 / sqrt(3), 11, 11, 11, 33, 33),
            ("payment_1", 1, 30, None, *[30] * 5),
        ],
        where="column_name IN ('total_payments', 'payment_1')",
    ),
    "claims_value_counts": ExpectedRows(
        [
            ("S1", 2, 0.5),
            ("S2", 1, 0.25),
            ("s1", 1, 0.25),
            ("A1", 3, 0.75),
            (None, 1, 0.25),
        ],
        "column_value frequency share",
        "column_name IN ('location_id', 'account')",
    ),
    "days_to_pay_median": ExpectedRows([("X", 2, 15, 22)]),
    "fee_schedule_utilization": ExpectedRows(
        [
            ("P1", "First", "Heart", 50, 2, 1, date(2024, 1, 5), 50, 1),
            ("P2", "Second", "Heart", 0, 1, 1, date(2024, 1, 5), 99, None),
            ("P3", "Third", None, 10, 0, 0, *nulls(3)),
        ]
    ),
    "top_charge_per_category": ExpectedRows(
        [(1, "Heart", "P1", 99), (3, "Heart", "P2", 99)]
    ),
}
EXPECTED_FORECASTING = {
    "claim_features_basic": ExpectedRows(
        [
            (1, 10, 2, 1, 8, 1 / 3, 66, 1, 1),
            (2, 20, *nulls(3), 11, -10, 0, 0),
            (3, *nulls(4), 1 / 9, 88, 0, 0),
            (4, *nulls(6), 0, 0),
        ]
    ),
    "claim_features_full": ExpectedRows(
        [
            (
                1,
                10,
                2,
                1,
                2,
                1 / 3,
                3,
                3,
                1,
                99,
                50,
                25,
                2,
                33,
                0.5,
                0.25,
                log(100),
                log(3),
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
            ),
            (
                2,
                20,
                *nulls(3),
                11,
                None,
                0,
                0,
                1,
                None,
                None,
                -1,
                *nulls(3),
                log(2),
                None,
                0,
                0,
                0,
                0,
                3,
                0,
                1,
                0,
            ),
            (
                3,
                *nulls(4),
                1 / 9,
                7,
                0,
                0,
                99,
                *nulls(6),
                log(100),
                None,
                1,
                0,
                0,
                0,
                2,
                0,
                2,
                0,
            ),
            (4, *nulls(6), 0, 0, 0, *nulls(6), 0, None, 2, 1, 0, 1, 1, 0, 0, 0),
        ]
    ),
    "claim_one_hot_encoding": ExpectedRows(
        [(1, 5, [0, 1, 2, 3]), (2, 5, [0, 1, 2, 4]), (3, 5, [0, 1]), (4, 5, [])]
    ),
    "claim_standard_scaling": ExpectedRows(
        [
            (1, True, 1, 1, 0, 1),
            (2, True, -1, -1, None, -1),
            (3, False, 1, None, None, -1),
            (4, False, -50 / 49, *nulls(3)),
        ]
    ),
    "open_claim_imputation": ExpectedRows(
        [(3, 2, 8, 99, 11, "X", "C", 2), (4, 2, 8, 0, 33, "Unknown", "Unknown", 5)]
    ),
}
EXPECTED_PAYMENTS = {
    "account_running_payments": ExpectedRows(
        [
            (1, "A1", 30, 30, 30, 36, -6, 30, 18),
            (2, "A1", -6, 24, 12, 36, -6, 30, 18),
            (5, "A1", 12, 36, 12, 36, -6, 30, 18),
        ]
    ),
    "payment_calendar_fields": ExpectedRows(
        [
            (
                23,
                5,
                "03-31-24",
                datetime(2024, 4, 10, 23, 0, 0, 5),
                datetime(2024, 2, 29, 23, 0, 0, 5),
                0,
                1,
                1,
            )
        ],
        "posted_hour posted_micros posted_text plus_10_days minus_1_month elapsed_days days_crossed months_crossed",
        "message_id = 1",
    ),
    "payment_sequence_gaps": ExpectedRows([(3, 4, 2, datetime(2024, 9, 4))]),
    "payments_above_average": ExpectedRows([(1, "X", 30, 12)]),
    "payments_incremental_load": ExpectedRows(
        [
            (1, 1, datetime(2024, 4, 1, 1)),
            (2, 2, datetime(2024, 6, 1)),
            (5, 3, datetime(2024, 9, 4)),
        ],
        "message_id load_run mark_after",
    ),
    "payments_partition_backfill": ExpectedRows(
        [(2, "first"), (5, "backfill")], "message_id loaded_by"
    ),
}
EXPECTED_STAFF = {
    "second_highest_salary": ExpectedRows(
        [("highest", 2, "Surgery", 200), ("lowest", 2, "Surgery", 200)]
    ),
    "staff_apply_changes": ExpectedRows(
        [(1, "Clinic", 1), (3, None, None), (4, "Surgery", None), (9, "Office", 3)],
        "staff_id department last_seq",
    ),
    "staff_credential_lists": ExpectedRows(
        [
            (1, ["en"], 1, 2, ["S1", "S2", "S1"], "S1", ["S2", "S1"], [], ["S1", "S2"]),
            (
                2,
                [],
                None,
                0,
                ["S2", "S1", "S3"],
                "S3",
                ["S1"],
                ["S1"],
                ["S1", "S2", "S3"],
            ),
            (3, [], None, 0, [], None, [], [], ["S1", "S3"]),
        ],
        where="staff_id < 4",
    ),
    "staff_directory_labels": ExpectedRows(
        [
            (1, "ASH, Ann", "ANAS", "Chief (S1)", ("a@x.example", "Town")),
            (2, "GROSS, Bo", "BOGR", "? (S2)", (None, None)),
        ],
        where="staff_id < 3",
    ),
    "staff_history_scd2": ExpectedRows(
        [
            (1, 1, "Surgery", None, datetime(2024, 6, 10, 12)),
            (1, 2, "Clinic", datetime(2024, 6, 10, 12), None),
            (2, 1, "Surgery", None, datetime(2024, 6, 1)),
            (3, 1, *nulls(3)),
            (4, 1, "Surgery", None, None),
            (9, 1, "Office", datetime(2024, 8, 1), None),
        ],
        "staff_id version_no department valid_from valid_to",
    ),
    "staff_reporting_chain": ExpectedRows(
        [
            (1, 1, 0, [1], "rooted"),
            (2, 1, 1, [1, 2], "rooted"),
            (3, 1, 2, [1, 2, 3], "rooted"),
            (4, *nulls(3), "loop"),
        ]
    ),
    "staff_subquery_flags": ExpectedRows(
        [
            (1, True, False, True, True),
            (2, *nulls(4)),
            (3, False, True, False, True),
            (4, True, False, False, False),
        ]
    ),
    "team_payroll_totals": ExpectedRows(
        [(1, 1, 3, 500, 2), (2, 1, 2, 200, 1), (3, 0, 1, 0, 0)]
    ),
}
EXPECTED_LANDING = {
    "awards_malformed_records": ExpectedRows(
        [
            ("awards_1.csv", 'Ash, "A"', None, "Q", june_date(5), -1.5, None),
            ("awards_1.csv", *nulls(5), "Bo,S1,Q,2024-02-30,1"),
        ]
    ),
    "coverage_api_load": ExpectedRows(
        [
            ("coverage_1.json", 0, june_date(1), "A1", None, None, 5),
            ("coverage_1.json", 1, june_date(1), *nulls(4)),
        ]
    ),
    "hours_schema_validation": ExpectedRows(
        [
            ("first_name", "ok", 0),
            ("hours_rounded", "mistyped", 1),
            ("note", "extra", 0),
            ("pay_code", "missing", 0),
        ],
        "column_name status bad_values",
        "status <> 'missing' OR column_name = 'pay_code'",
    ),
    "transfer_log_archive": ExpectedRows([("", 1), ("ok", 2), ("ok ", 1)]),
}
EXPECTED_RESULTS = (
    EXPECTED_PAYROLL
    | EXPECTED_SCHEDULING
    | EXPECTED_CASES
    | EXPECTED_CLAIMS
    | EXPECTED_FORECASTING
    | EXPECTED_PAYMENTS
    | EXPECTED_STAFF
    | EXPECTED_LANDING
)


@pytest.fixture(scope="module")
def practice_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("practice"), **TABLES)


def round_and_sort_rows(rows):
    return sort_rows(
        tuple(round(float(v), 9) if isinstance(v, float | Decimal) else v for v in row)
        for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_output_matches_expected_rows(spark, practice_dir, name):
    expected_rows, columns, condition = EXPECTED_RESULTS[name]
    assert round_and_sort_rows(
        collect_sorted_rows(
            JOBS[name](spark, practice_dir).where(condition), *columns.split()
        )
    ) == round_and_sort_rows(expected_rows)


@pytest.mark.parametrize(
    ("name", "stored", "column", "values"),
    [
        ("payroll_fact_load", "payroll_facts/month=2024-07", "full_name", ["Di Ash"]),
        (
            "payroll_fact_load",
            "unmatched_lines",
            "full_name",
            ["Ann Ash", "Bo Groß", "Cy Ash", "Di Ash"],
        ),
        ("cases_error_routing", "clean_cases", "provider_2", ["Cher"]),
        ("cases_error_routing", "rejected_cases", "patient", ["A1", "B2"]),
        (
            "awards_malformed_records",
            "quarantine",
            "bad_line",
            ["Bo,S1,Q,2024-02-30,1"],
        ),
        ("account_surrogate_keys", "accounts", "account_key", [100, 101]),
        ("staff_apply_changes", "staff/version=2", "staff_id", [1, 3, 4, 9]),
        ("coverage_api_load", "dead_letters/version=2", "page", ["coverage_2.json"]),
        ("stream_remittance_decode", "dead_letter", "message_id", [1, 1, 2, 5]),
    ],
)
def test_output_table_has_expected_values_after_rerun(
    spark, practice_dir, tmp_path, name, stored, column, values
):
    for _ in range(2):
        JOBS[name](spark, practice_dir, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / stored)), column) == [
        (value,) for value in values
    ]
