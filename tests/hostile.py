"""Generate synthetic input tables from small pools of edge-case values to force collisions.

The strings are deliberately corrupted for fuzz testing: ties, boundary values, duplicates and
unusual Unicode all occur frequently.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

NAMES = [
    "ann",
    "Ann ",
    "ANNE",
    "an",
    "bnn",
    "o'ßa-LEE",
    "ßa",
    "テa",
    "Ян",
    "😀x",
    " ",
    "a.b",
    "Na",
]
BIRTH_DATES = [
    "1980-02-29",
    "02/29/1980",
    "1980-02-29 10:00:00",
    "2006-03-10",
    "1900-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    "0001-01-01",
    "1582-10-10",
    "1677-09-21 00:12:43",
    "1677-09-21 00:12:44",
    "2024-03-10 02:30:00",
    "2025-03-01 00:00:01",
    "2026-01-05",
    "2026-01-05 00:00:01",
    "2262-04-11 23:47:17",
    "9999-12-31 23:59:59",
]
INVALID_TIMESTAMPS = [
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "2024-01-05\n",
    "2024-01-05 24:00:00",
    " ",
]
CODES = [
    "A1",
    "a1 ",
    "A.1",
    "A11",
    "B1",
    "B2",
    "C1",
    "C.1",
    "D1",
    "ß1",
    " ",
    "nan ",
    "A2",
    "1",
]
VALUES = [
    "1",
    "2",
    "2.0",
    "4",
    "4.01",
    "-3",
    "0",
    "Positive",
    " negative",
    "<5",
    "1e3",
    "5 ",
    "٣",
]
HEADERS = {
    "Patient Data": [
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
    ],
    "Visit Data": ["visit_id", "patient_id", "provider_id", "visit_date", "icd_code"],
    "Lab Results": ["visit_id", "test_name", "test_value"],
    "Icd_reference": ["diagnosis", "icd10", "description", "icd10"],
    "icd_reference": ["code"],
}
CELLS = [
    "1",
    "-2",
    "3.5",
    " 4",
    "x",
    "",
    None,
    "NA",
    "a1 ",
    '"q"',
    '"a,""b"""',
    '""',
    'c"',
    "d\ne",
]
LOG_DETAILS = [
    "A_B | 0 | ERROR",
    "A_B | 4 | ERROR",
    "A_B | 12 | ERROR",
    "C | 040 | WARN",
]
INVALID_LOG_DETAILS = [
    "",
    "a | 1 | ERROR",
    "C | 1234567890123 | WARN",
    "C | 1 | WARN | x",
    "| x",
]


class FuzzTableGenerator:
    """Generates random rows for every input table from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def all(self) -> dict[str, list]:
        """Generate the rows of each table, keyed by table name."""
        dates = [
            date(2024, 3, 1),
            date(2024, 3, 10),
            date(2025, 3, 1),
            date(2025, 7, 1),
        ]
        dates += [date(2025, 9, 1), date(2026, 1, 1)]
        corrections = [
            self.visit() | {"correction_id": 7 * n % 199} for n in range(199)
        ]
        return {
            "raw_patients": [("P0", "walk", "in", "0001-01-01", None)]
            + [self.patient(self.random.randrange(1, 160)) for _ in range(150)],
            "raw_visits": [self.visit() for _ in range(900)],
            "raw_labs": [self.lab() for _ in range(6000)],
            "raw_icd": [
                (code, self.dirty(["z", "é", "Z"]), self.dirty(["one", "two"]))
                for code in [*CODES[:2], *CODES[3:7], "D1", "SS1", None]
            ],
            "icd_changes": [
                (
                    self.dirty(CODES),
                    self.dirty(["ADD", "RETIRE"], ["add"]),
                    self.pick([*dates, None]),
                )
                for _ in range(60)
            ],
            "patient_extracts": [
                (
                    *self.patient(
                        self.random.randrange(60), NAMES[:3], BIRTH_DATES[:3]
                    ),
                    self.pick(dates),
                )
                for _ in range(300)
            ],
            "visit_corrections": corrections + corrections[:20],
            "sheet_rows": [
                row for delivery_id in range(40) for row in self.delivery(delivery_id)
            ],
            "audit_lines": [row for log_id in range(4) for row in self.log(log_id)],
        }

    def pick(self, values):
        """Return a random element of `values`."""
        return self.random.choice(values)

    def dirty(self, common_values, rare_values=()):
        """Pick from `common_values`, or occasionally from `rare_values` and the missing values."""
        if self.random.random() < 0.92:
            return self.pick(common_values)
        return self.pick([None, "", "N/A", *rare_values])

    def patient(self, patient_no: int, names=NAMES, birth_dates=BIRTH_DATES) -> tuple:
        """Generate a patient row."""
        return (
            self.dirty([f"P{patient_no}"], [f"p{patient_no}", f"P{patient_no} "]),
            self.dirty(names),
            self.dirty(names),
            self.dirty(birth_dates, EDGE_CASE_TIMESTAMPS + INVALID_TIMESTAMPS),
            self.dirty(["F", "F", "F", "f ", "M"], [" "]),
        )

    def visit(self) -> dict:
        """Generate a visit row, skewed so that about a third of visits belong to one patient."""
        start = self.pick(
            [datetime(2024, 2, 20), datetime(2024, 2, 20), datetime(2025, 11, 20)]
        )
        visit_time = start + timedelta(
            self.random.randrange(48), self.pick([0, 0, 1, 86399])
        )
        follow_up_date = (
            visit_time + timedelta(self.random.randrange(-1, 9))
        ).strftime("%m/%d/%Y")
        patient_no = self.pick(
            [0, self.random.randrange(12), self.random.randrange(170)]
        )
        words = [
            *NAMES,
            f"p{patient_no}",
            f"p{patient_no}1",
            "𐐨ann",
            "ann𐐨",
            "_ann",
            "axb",
        ]
        return {
            "visit_id": self.visit_id(),
            "patient_id": self.dirty([f"P{patient_no}"], [f"P{patient_no} ", " "]),
            "provider_id": self.dirty(
                ["PR1", "PR2", "pr2", "PRé"], [f"PR{patient_no}"]
            ),
            "visit_date": self.dirty(
                [str(visit_time)], EDGE_CASE_TIMESTAMPS + INVALID_TIMESTAMPS
            ),
            "location": self.dirty(["North", "north", "South"]),
            "reason_for_visit": self.dirty([" ".join(self.random.sample(words, 3))]),
            "icd_code": self.dirty(CODES),
            "visit_status": self.dirty(
                ["Completed", "completed\t", "Completed", "No Show"]
            ),
            "billable_amount": self.dirty(VALUES[:7], VALUES),
            "currency": self.dirty(["USD", " usd", "EUR"]),
            "follow_up_date": self.dirty(
                [follow_up_date], EDGE_CASE_TIMESTAMPS + INVALID_TIMESTAMPS
            ),
            "received_at": self.received_at(),
        }

    def lab(self) -> tuple:
        """Generate a lab row."""
        test_name = self.dirty(
            ["glucose", "Glucose", "glucose ", "Flu A", "Eiweiß", "EIWEISS"], ["NAN"]
        )
        return (
            self.visit_id(),
            test_name,
            self.dirty(VALUES, ["400", "0.04"]),
            self.received_at(),
        )

    def visit_id(self) -> str | None:
        """Pick a visit ID from a pool small enough to produce duplicates, or the catch-all ID."""
        return self.dirty([f"V{self.random.randrange(3000)}"], ["V0"] * 3)

    def received_at(self) -> datetime:
        """Generate a timestamp at midnight or one microsecond after it."""
        return datetime(2024, 3, 1) + timedelta(
            self.random.randrange(45), 0, self.pick([0, 0, 1])
        )

    def delivery(self, delivery_id: int) -> list[tuple]:
        """Generate the sheet rows for one delivery."""
        rows = []
        for name in self.random.sample(
            [*HEADERS, *(f"{name}\t" for name in HEADERS)], 4
        ):
            columns = HEADERS[name.strip()]
            header = [
                self.dirty([c], [f" {c.upper()}", "gender", 'x"']) for c in columns
            ]
            pool = self.pick([CELLS[:2], CELLS[:3], CELLS[:9], CELLS])
            lines = [[], header] if self.random.random() < 0.9 else [[None, ""]]
            for _ in range(self.random.randrange(5)):
                lines.append(
                    self.random.choices(pool, k=len(header) + self.pick([0, 0, 1, -1]))
                )
            if self.random.random() < 0.5:
                lines = [
                    [",".join(cell or "" for cell in line), None] for line in lines
                ]
            rows += [
                (delivery_id, name, 2 * i + 1, line) for i, line in enumerate(lines)
            ]
        return rows

    def log(self, log_id: int) -> list[tuple]:
        """Generate the lines of one audit log, spanning several blocks and including duplicates."""
        timestamps = [
            "2024-03-10T02:30:00",
            "2024-03-10T03:00:00.000001",
            "0001-01-01T00:00:00",
        ]
        invalid_timestamps = [
            "2024-03-10 02:30:00",
            "2024-02-30T00:00:00",
            "2024-03-10T02:30:00.123",
        ]
        lines, line_no = [], 0
        for _ in range(200):
            line_no += self.pick([1, 1, 1, 2, 30_000 * log_id + 1])
            fields = (
                self.dirty(timestamps, invalid_timestamps),
                self.dirty(["ops", " ops"]),
                self.dirty(
                    ["DETECT", "INGEST", "EXPORT", *["VALIDATION"] * 4], ["export"]
                ),
                self.dirty(["labs", "QUARANTINE_OUTPUT"]),
                self.dirty(LOG_DETAILS, INVALID_LOG_DETAILS),
            )
            lines.append(
                (log_id, line_no, " | ".join(f for f in fields if f is not None))
            )
        return lines + lines[:15]
