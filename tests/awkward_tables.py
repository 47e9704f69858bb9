"""Small input tables filled with the edge cases that their schemas allow.

All names, addresses and numbers are synthetic, and the malformed text is intentional. Values are sampled from
short lists to produce duplicate keys and frequent ties. The first value of each list is chosen outright a third
of the time, so that every column is skewed toward a hot value.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from tests.support import write_tables

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
NEXT_LINE = "\x85"
EMOJI = "\N{PILL}"
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
ARABIC_THREE = "\N{ARABIC-INDIC DIGIT THREE}"

FIRST_NAMES = ["Ann", "Ann", "Bo", f"{NBSP}Ann\t", "ann", "", None, "Zoë"]
LAST_NAMES = ["Ash", "Ash", "Weiß", f"Ash{EM_SPACE}", "De Vo", None, ""]
FULL_NAMES = [
    "Ann Ash",
    "Bo Ash",
    f" Ann{NBSP} Ash{NEXT_LINE}",
    "Ann Weiß",
    "Ann",
    "Ann De Vo",
    " ",
    "\tBo Ash",
    None,
]
SITES = ["S1", "S2", "S3", "s1", " S1", "", "S9", None]
PAY_CODES = [
    "Regular",
    "CALL",
    "call",
    "Bonus",
    "BONUS ",
    "Call Back",
    "CALLBACK",
    "expenses",
    "Holiday",
    "",
    None,
]
DATES = [
    date(2024, 3, 10),
    date(2024, 3, 9),
    date(2024, 3, 11),
    date(2024, 3, 16),
    date(2024, 3, 31),
    None,
]
WIDE_RANGE_DATES = [
    *DATES,
    date(2024, 4, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2025, 3, 10),
]
TIME_STRINGS = [
    "02:30",
    "00:00",
    "08:00",
    "12:15",
    "23:59",
    "23:59",
    "24:00",
    "8:00",
    "08:00\n",
    None,
]
HOURS = [8.0, 0.0, -0.0, 4.0, 6.0, 0.25, -8.0, 24.0, 24.5, math.nan, None]
AMOUNTS = [0.0, -0.0, 250.0, 100.01, 33.33, -20.5, 1e9, 0.01, math.nan, None]
DECIMAL_AMOUNTS = [
    Decimal(text)
    for text in ("100.01", "0.00", "250.00", "-20.50", "33.33", "9999999999.99")
] + [None]
TEXTS = [
    "Alpha",
    "alpha",
    "Beta, Inc.",
    ' "Q" ',
    "two\r\nlines",
    "\\",
    "",
    NBSP,
    "nan",
    "Unknown",
    EMOJI,
    WIDE_A,
    None,
]
ACCOUNTS = ["A1", "A2", "A3", "a1", " A1", "", EMOJI, WIDE_A, None]
CODES = ["C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "C9", "c1", None]
VALID_DATE_STRINGS = [
    "2024-03-10",
    "03/10/2024",
    "2024-02-29",
    "2024-12-01",
    "2024-12-31",
    "2025-01-02",
    "07/04/2024",
]
DATE_STRINGS = [
    *VALID_DATE_STRINGS * 4,
    "2024-02-30",
    "2024-3-1",
    " 2024-03-10",
    "2024-03-10\n",
    "0000-01-01",
    "45410",
    "",
    None,
]
VALID_NUMBER_STRINGS = ["100", "100.0", "0", "-1", "-2.5", "007", "3"]
NUMBER_STRINGS = [
    *VALID_NUMBER_STRINGS * 3,
    "1e3",
    "+1",
    ".5",
    "5.",
    "$1,200.00",
    "NaN",
    "",
    None,
]
NOTES = [
    "",
    "URGENT: 39801 356, 2102 1111",
    f"{EMOJI}{EMOJI} dose\n123 45{NBSP}{EM_SPACE}x",
    f"\nurgent {ARABIC_THREE} 7",
    "12",
    "long " * 4000 + "987 65",
    None,
]
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 123456),
    datetime(2024, 1, 31),
    datetime(2024, 3, 31, 23, 59, 59, 999999),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 7, 1),
    datetime(2024, 9, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 30, 12),
]
JSON_PAYLOADS = [
    '{"method":"CARD","trace":"t\\u00e9","payer":{"plan":"P","tier":2},"tags":{"debug":"1","desk":null,"Z":"z"}}',
    '{"adjustments":[{"code":"J1","amount":1.005},{"code":"J1","amount":1.005},null,{"amount":-2.675}]}',
    '{"adjustments":[{"code":"J2","amount":3e1}],"tags":{"channel":"fax","stage":"raw","":""}}',
    '{"Method":"check","payer":null,"adjustments":null,"tags":null,"layout":[1,{"deep":true}]}',
    '{"method":"cash","payer":{"plan":"P","tier":"gold"}}',
    ' {"adjustments":[]}\n',
    "{}",
    '{"method":"card"} trailing',
    '{"method":"card"}{"method":"card"}',
    '{"method":"card"},{"method":"card"}',
    '{"method":"card"}]}',
    '{"method":"card","payer":{"plan":',
    '{"method":card,"trace":"t"}',
    "{'method':'card'}",
    '[{"method":"card"}]',
    "null",
    "7",
    "",
    None,
]
STRING_ARRAYS = [
    ["S2", "S1", None, "S1"],
    [],
    [None],
    ["S1"],
    [" EN", "en ", "", "Dé"],
    ["S3", "S2"],
    None,
]

HOURS_HEADERS = [
    "first_name,last_name,period_start,location_id,pay_code,scheduled_hours,hours_rounded",
    ' first_name ,"last_name", period_start ,location_id,pay_code,hours_rounded,cost_center',
    "period_start,period_start,First_Name,file_name,,a.b,hours_rounded",
    "first_name,last_n",
]
HOURS_FIELDS = [
    "8",
    "2024-03-10",
    "2024-02-30",
    '"Ash, ""Jr"""',
    " 8",
    "-0.5",
    "",
    '""',
    "Zoë",
]
AWARD_LINES = [
    "Ann Ash,S1,Quality,2024-03-10,100.50",
    '"Ash, ""Ann""", S1 ,"",,',
    "Bo Ash,,Quality,2024-02-30,1",
    "Bo Ash,,Quality,03/10/2024,1",
    'Bo Ash,,Quality,2024-03-10,"1,200"',
    "full_name,facility,bonus_type,effective_date,total_amount",
    "short,line",
    "a,b,c,2024-03-10,5,surplus",
    "#lone\rreturn,,,,",
    " ",
    "",
]
MILEAGE_LINES = [
    "Ann Ash,2024-03-10,12,true,",
    "Bo Ash,,-3,FALSE,",
    "Bo Ash,2024-03-11,99999999999999999999,,,x",
    "Cy",
]
LOG_FRAGMENTS = [
    "copied\n",
    "copied\r\n",
    " Copied \r",
    "\n",
    f"{EMOJI}{NEXT_LINE}\n",
    "\N{BYTE ORDER MARK}x\n",
    "no end",
]
BASE_COVERAGE_RECORD = {
    "account": "A1",
    "carrier": 'É "Q"',
    "active": True,
    "plan": {"copay": 12.5},
}
COVERAGE_RECORDS = [BASE_COVERAGE_RECORD, {}, {"plan": None}, None]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables and return their directory."""
    return write_tables(data_dir, **_EdgeCaseGenerator(seed).tables())


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: list) -> Any:
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def some(self, values: list, max_count: int) -> list:
        return [self.pick(values) for _ in range(self.random.randint(0, max_count))]

    def rows(self, count: int, key: str | None = None, **columns: list) -> list[dict]:
        ids = self.random.sample(range(-5, count * 2), count)
        sampled_rows = [
            {name: self.pick(values) for name, values in columns.items()} for _ in ids
        ]
        return (
            [row | {key: row_id} for row, row_id in zip(sampled_rows, ids, strict=True)]
            if key
            else sampled_rows
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + [self.pick(rows) for _ in range(len(rows) // 3)]
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def tables(self) -> dict[str, list[dict]]:
        name_columns = {"first_name": FIRST_NAMES, "last_name": LAST_NAMES}
        job_columns = {
            "department": TEXTS[:3] + [None],
            "location_id": SITES,
            "salary": DECIMAL_AMOUNTS,
        }
        claims = self.claims()
        staff = self.staff(name_columns | job_columns)
        messages = self.rows(
            400,
            "message_id",
            claim_id=[claim["claim_id"] for claim in claims[:60]] + [9999, None] * 5,
            account=ACCOUNTS,
            carrier=TEXTS,
            posted_at=[*TIMESTAMPS, None],
            enqueued_at=[
                timestamp + timedelta(hours=hours)
                for timestamp in TIMESTAMPS
                for hours in (0, 30)
            ],
            amount=DECIMAL_AMOUNTS,
            body=JSON_PAYLOADS,
        )
        changes = self.rows(
            500,
            "change_seq",
            staff_id=[member["staff_id"] for member in staff[:40]] + [1000, 1001, 1002],
            op=["U", "I", "D", "d"],
            changed_at=TIMESTAMPS
            + [TIMESTAMPS[1] + timedelta(hours=40 * step) for step in range(200)],
            captured_at=TIMESTAMPS,
            department=["Alpha", None],
            salary=DECIMAL_AMOUNTS[:2],
        )
        return {
            "claims": claims,
            "staff": staff,
            "payment_events": self.redelivered(messages),
            "staff_changes": self.redelivered(changes),
            "pay_hours": self.rows(
                500,
                **name_columns,
                period_start=WIDE_RANGE_DATES,
                location_id=SITES,
                pay_code=PAY_CODES + TEXTS[2:6],
                scheduled_hours=HOURS,
                hours_rounded=HOURS,
            ),
            "staff_bonus": self.rows(
                150, first_name=FIRST_NAMES[:-1], last_name=LAST_NAMES, bonus=AMOUNTS
            ),
            "facility_bonus": self.rows(
                300,
                full_name=FULL_NAMES,
                facility=[None, *SITES],
                bonus_type=["Quality", "quality", None],
                effective_date=WIDE_RANGE_DATES,
                total_amount=AMOUNTS[2:] + AMOUNTS,
            ),
            "shifts": self.rows(
                400,
                "shift_id",
                **name_columns,
                location_id=SITES,
                task_name=TEXTS,
                shift_start_date=WIDE_RANGE_DATES,
                shift_start_time=TIME_STRINGS,
                shift_end_date=[*WIDE_RANGE_DATES, date(9999, 12, 31)],
                shift_end_time=TIME_STRINGS,
                scheduled_hours=HOURS,
                pay_code=["bonus", *PAY_CODES],
            ),
            "patient_cases": self.rows(
                300,
                "case_id",
                service_date=WIDE_RANGE_DATES,
                facility=SITES,
                patient=[*ACCOUNTS[:-3], "A7", None],
                provider=FULL_NAMES,
                provider_2=[None, *FULL_NAMES],
                start_time=TIME_STRINGS,
                end_time=TIME_STRINGS,
                worked_hours=HOURS,
                page_count=[
                    3,
                    0,
                    20,
                    21,
                    -4,
                    3_037_000_499,
                    3_037_000_500,
                    -(2**63),
                    None,
                ],
                notes=NOTES,
            ),
            "landing_files": self.landing_files(),
            "facilities": [
                {"location_id": site, "facility_name": f"Site {site}", "market": market}
                for site, market in (
                    ("S1", "North"),
                    ("S2", "North"),
                    ("S3", None),
                    ("S4", "South"),
                )
            ],
            "fee_schedule": [
                {
                    "cpt_code": code,
                    "procedure_name": code * 2,
                    "category": category,
                    "list_price": self.pick(DECIMAL_AMOUNTS),
                }
                for code, category in zip(
                    CODES, ["Heart"] * 7 + ["heart", None], strict=False
                )
            ],
        }

    def claims(self) -> list[dict]:
        amount_columns = [
            "total_payments",
            "due_patient",
            "due_insurance",
            *(f"payment_{n}" for n in (1, 2, 3, "last")),
        ]
        category_columns = [
            "secondary_code",
            "primary_carrier",
            "secondary_carrier",
            "claim_class",
            "provider_category",
        ]
        return self.rows(
            600,
            "claim_id",
            account=ACCOUNTS,
            cpt_code=CODES,
            location_id=SITES,
            provider=TEXTS + [f"Provider {i}" for i in range(150)],
            referrer=TEXTS,
            **dict.fromkeys(
                [
                    "service_date",
                    "filed_date",
                    "batch_date",
                    "last_payment_date",
                    "paid_date",
                ],
                DATE_STRINGS,
            ),
            **dict.fromkeys(["charge", "units", "expected", "allowed"], NUMBER_STRINGS),
            **dict.fromkeys(amount_columns, AMOUNTS),
            **dict.fromkeys(category_columns, TEXTS),
        )

    def staff(self, columns: dict[str, list]) -> list[dict]:
        staff = self.rows(
            200,
            "staff_id",
            **columns,
            job_title=["Standard Nurse ", "standard nurse", "100%_Standard", "", None],
            hired_on=WIDE_RANGE_DATES,
            email=[
                "Ann@Clinic.example",
                f"a@b@c.example{NBSP}",
                "no at sign",
                "",
                None,
            ],
            phone=["555-0100 x12", "123", f"{ARABIC_THREE}555{EMOJI}01\n", "", None],
            languages=STRING_ARRAYS,
            cleared_sites=STRING_ARRAYS,
            address=[
                {"street": '1 "A"\nWay', "city": f" Town{NBSP}", "postcode": ""},
                {},
                None,
            ],
        )
        ids = [member["staff_id"] for member in staff]
        root_manager_ids = [None, 9999, ids[2], ids[4], ids[3]]
        for index, member in enumerate(staff):
            preceding_ids = ids[max(index - 3, 0) : index]
            member["manager_id"] = (
                root_manager_ids[index]
                if index < len(root_manager_ids)
                else self.pick(ids[:5] + preceding_ids * 8)
            )
        return staff

    def landing_files(self) -> list[dict]:
        def build_csv(header: str, lines: list[str]) -> str:
            line_end = self.pick(["\n", "\r\n"])
            return (
                self.pick(["", line_end])
                + line_end.join([header, *lines])
                + self.pick([line_end, ""])
            )

        def generate_hours_lines() -> list[str]:
            return [
                ",".join(
                    self.pick(HOURS_FIELDS) for _ in range(self.pick([7, 7, 2, 8]))
                )
                for _ in range(8)
            ]

        file_contents = {}
        for i in range(12):
            coverage_json = json.dumps(
                {
                    "as_of": self.pick(DATE_STRINGS),
                    "records": self.some(COVERAGE_RECORDS, 4),
                },
                indent=1,
            )
            file_contents |= {
                f"hours_20240310_{i}.csv": build_csv(
                    HOURS_HEADERS[i % 4], generate_hours_lines()
                ),
                f"awards_20240310_{i}.csv": build_csv(
                    AWARD_LINES[5], self.some(AWARD_LINES, 12)
                ),
                f"mileage_20240310_{i}.csv": build_csv(
                    "name, day,miles,ok,blank", self.some(MILEAGE_LINES, 3)
                ),
                f"transfer_20240310_{i}.log": "".join(self.some(LOG_FRAGMENTS, 6)),
                f"coverage_20240310_{i}.json": self.pick(
                    [
                        coverage_json,
                        coverage_json[:-3],
                        coverage_json + "x",
                        '{"error":{}}',
                        "[]",
                    ]
                ),
            }
        awards_csv = build_csv(AWARD_LINES[5], AWARD_LINES)
        edge_case_names = [
            "awards_a b+c%41é.csv",
            "awards_[x]:{y}.csv",
            "awards_../up.csv",
            "_hidden.csv",
            "AWARDS_1.CSV",
        ]
        file_contents |= dict.fromkeys(
            [*edge_case_names, "awards_1.csv.tmp", "awardsX.csv", "notes.gz"],
            awards_csv,
        )
        for name_template in (
            "hours_20240311_{}.csv",
            "awards_20240311_{}.csv",
            "coverage_20240311_{}.json",
            "transfer_{}.log",
        ):
            file_contents |= {
                name_template.format(1): "",
                name_template.format(2): None,
                name_template.format(3): "\n",
            }
        file_metadata = self.rows(
            len(file_contents),
            arrived_at=[*TIMESTAMPS, None],
            declared_rows=[8, 0, 3, None],
        )
        return [
            row | {"file_name": name, "file_text": file_contents[name]}
            for row, name in zip(file_metadata, file_contents, strict=True)
        ]
