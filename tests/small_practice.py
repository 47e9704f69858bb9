"""Test tables for a fictional medical practice, small enough to compute every expected result by hand."""

from datetime import date, datetime
from decimal import Decimal
from math import nan


def rows(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def june_date(day):
    return date(2024, 6, day)


CLAIMS = rows(
    "claim_id account service_date paid_date charge total_payments due_insurance cpt_code provider location_id",
    (1, "A1", "2024-01-01", "2024-01-11", "99", 33, 2, "P1", "b", "S1"),
    (2, "A1", "2024-01-05", "2024-01-25", "1", 11, -1, "P1", "z", "S2"),
    (3, "A1", "01/05/2024", "n/a", "99.0", 11, 2, "P2", "new", "s1"),
    (4, None, "2024-02-30", None, "0", nan, None, "P9", None, "S1"),
)
for claim in CLAIMS[:3]:
    claim |= {"primary_carrier": "X", "claim_class": "C"}
CLAIMS[0] |= {
    "filed_date": "01/03/2024",
    "batch_date": "2024-01-02",
    "last_payment_date": "2024-01-09",
}
CLAIMS[0] |= {
    "units": "2",
    "expected": "50",
    "allowed": "25",
    "due_patient": 1,
    "secondary_code": "",
}
CLAIMS[0] |= {"payment_1": 30, "payment_2": -5, "payment_3": 0, "payment_last": 8}
CLAIMS[1] |= {"units": "-1"}
CLAIMS[2] |= {"due_patient": 5}

STAFF = rows(
    "staff_id first_name last_name department location_id job_title salary manager_id cleared_sites",
    (
        1,
        "Ann",
        "Ash",
        "Surgery",
        "S1",
        "Chief",
        Decimal(300),
        None,
        ["S2", "S1", None, "S1"],
    ),
    (2, "Bo", " Groß", "Surgery", "S2", None, Decimal(200), 1, ["S1", "S3"]),
    (3, "Cy", "Ash", None, None, None, None, 2, None),
    (4, "Cy", "Ash", "Surgery", None, None, Decimal(100), 4, None),
)
STAFF[0] |= {
    "languages": [" EN", None, "en", ""],
    "email": " A@X.example",
    "address": {"city": " Town"},
}

TABLES = {
    "claims": CLAIMS,
    "staff": STAFF,
    "facilities": rows(
        "location_id facility_name market", ("S1", "One", "North"), ("S2", "Two", None)
    ),
    "fee_schedule": rows(
        "cpt_code procedure_name category list_price",
        ("P1", "First", "Heart", Decimal(50)),
        ("P2", "Second", "Heart", Decimal(0)),
        ("P3", "Third", None, Decimal(10)),
    ),
    "payment_events": rows(
        "message_id claim_id account carrier posted_at enqueued_at amount",
        *[
            (
                1,
                1,
                "A1",
                "X",
                datetime(2024, 3, 31, 23, 0, 0, 5),
                datetime(2024, 4, 1, 1),
                Decimal(30),
            )
        ]
        * 2,
        (2, 1, "A1", "Y", datetime(2024, 6, 1), datetime(2024, 6, 1), Decimal(-6)),
        (5, 2, "A1", None, datetime(2024, 9, 2), datetime(2024, 9, 4), Decimal(12)),
    ),
    "staff_changes": rows(
        "change_seq staff_id op changed_at captured_at department",
        (1, 1, "U", datetime(2024, 6, 10, 12), datetime(2024, 7, 5), "Clinic"),
        (2, 2, "D", datetime(2024, 6, 1), datetime(2024, 6, 1), None),
        (3, 9, "I", datetime(2024, 8, 1), datetime(2024, 8, 1), "Office"),
    ),
    "pay_hours": rows(
        "first_name last_name period_start location_id pay_code scheduled_hours hours_rounded",
        ("Ann", "Ash", june_date(1), "S1", "Regular", 9, 1),
        ("Ann", "Ash", june_date(15), "S2", "call", 1, 0),
        ("Ann", "Ash", june_date(15), "S3", None, None, 1),
        ("Ann", "Ash", None, None, None, None, nan),
        ("Bo", "Groß", june_date(1), "S1", "Holiday", None, 2),
        ("Cy", "Ash", june_date(1), None, "Bonus", None, None),
        ("Di", "Ash", date(2024, 7, 1), None, None, None, None),
    ),
    "staff_bonus": rows(
        "first_name last_name bonus",
        ("Ann", "Ash", 1),
        ("Ann", "Ash", -1),
        ("Bo", "Groß", nan),
    ),
    "facility_bonus": rows(
        "full_name facility bonus_type effective_date total_amount",
        (" Ann Ash", "S1", "Q", june_date(5), 10),
        *[("Ann Ash", None, "Q", june_date(5), 5)] * 2,
        ("Ann Ash\t", "S9", "Q", june_date(5), 7),
        ("Bo Groß", "S1", "R", june_date(5), 1),
        ("Bo Groß", None, "R", june_date(5), 2),
        ("Ann Ash", None, "Q", date(2024, 7, 5), 3),
        (None, None, "R", None, 4),
    ),
    "shifts": rows(
        """shift_id first_name last_name location_id
        shift_start_date shift_start_time shift_end_date shift_end_time scheduled_hours""",
        (1, "Ann", "Ash", "S1", june_date(1), "08:00", june_date(1), "16:00", 8),
        (2, "Ann", "Ash", "S2", june_date(1), "15:30", june_date(2), "08:00", 16),
        (3, "Ann", "Ash", "S2", june_date(2), "08:00", june_date(2), "09:00", 1),
        (4, "Ann", "Ash", "S2", june_date(8), "08:00", june_date(8), "24:00", None),
        (5, "Eve", "Ash", "S1", june_date(1), "08:00", june_date(1), "09:00", 1),
    ),
    "patient_cases": rows(
        "case_id service_date facility patient provider provider_2 start_time end_time worked_hours page_count notes",
        (
            1,
            june_date(1),
            "S1",
            "A1",
            " Ann  Ash",
            "Cher",
            "15:00",
            "17:10",
            2,
            4,
            "URGENT \U0001f6001234 56 \n x",
        ),
        (2, date(2024, 1, 5), "S9", "A1", None, None, "23:50", "00:10", 25, -1, None),
        (3, None, None, "B2", None, None, None, None, None, None, None),
    ),
    "landing_files": rows(
        "file_name arrived_at file_text",
        (
            "awards_1.csv",
            None,
            '\nheader\r\n"Ash, ""A""",,Q,2024-06-05,-1.5\nBo,S1,Q,2024-02-30,1',
        ),
        (
            "hours_1.csv",
            None,
            " first_name ,hours_rounded,note\nAnn,1e3,x\nBo,2,x\nCy,bad",
        ),
        (
            "coverage_1.json",
            None,
            '{"as_of": "2024-06-01", "records": [{"account": "A1", "plan": {"copay": 5}}, {}]}',
        ),
        ("coverage_2.json", None, '{"error": {}}'),
        ("transfer_1.log", datetime(2024, 1, 1), "ok\r\n\rok \n"),
        ("transfer_2.log", None, "ok"),
    ),
}
