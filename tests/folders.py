"""Helpers for writing small input datasets. All people and records in the tests are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartmill.layout import LABS, PATIENTS, VISITS

DEFAULT_RECEIVED_AT = datetime(2024, 6, 1)

# Dummy keys for tests only; these are not real secrets.
KEY = bytes(range(32))
OTHER_KEY = bytes(range(100, 132))


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_RECEIVED_AT_FIELD = {"received_at": pa.timestamp("us")}
SCHEMAS = {
    "raw_patients": _string_fields(*PATIENTS.columns),
    "raw_visits": _string_fields(*VISITS.columns) | _RECEIVED_AT_FIELD,
    "raw_labs": _string_fields(*LABS.columns) | _RECEIVED_AT_FIELD,
    "raw_icd": _string_fields("diagnosis_code", "description", "chapter"),
    "icd_changes": _string_fields("diagnosis_code", "change_type")
    | {"effective_date": pa.date32()},
    "patient_extracts": _string_fields(*PATIENTS.columns)
    | {"extract_date": pa.date32()},
    "visit_corrections": {"correction_id": pa.int64()}
    | _string_fields(*VISITS.columns)
    | _RECEIVED_AT_FIELD,
    "workbooks": {"workbook_id": pa.int64(), "file_name": pa.string()}
    | _RECEIVED_AT_FIELD
    | {"file_bytes": pa.binary()},
    "sheet_rows": {
        "delivery_id": pa.int64(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    },
    "audit_lines": {
        "log_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
}


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build the input table `name` as an Arrow table from `rows`, given as tuples or dicts."""
    schema = pa.schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_input_tables(input_dir: Path, **tables) -> str:
    """Write all input tables to `input_dir` as Parquet; omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def patient(
    patient_id, first_name="Ann", last_name="Lee", born="1980-05-01", gender="F"
) -> tuple:
    """Build a patient row with valid defaults."""
    return (patient_id, first_name, last_name, born, gender)


def visit(visit_id, patient_id="P1", visit_date="2024-01-10", **others) -> dict:
    """Build a completed visit row with valid defaults."""
    defaults = {
        "provider_id": "PR1",
        "icd_code": "I10",
        "visit_status": "Completed",
        "received_at": DEFAULT_RECEIVED_AT,
    }
    fields = {"visit_id": visit_id, "patient_id": patient_id, "visit_date": visit_date}
    return defaults | fields | others


def lab(
    visit_id, test_name="Glucose", test_value="95", received_at=DEFAULT_RECEIVED_AT
) -> tuple:
    """Build a lab row with valid defaults."""
    return (visit_id, test_name, test_value, received_at)


# One row for each pass or fail case of the ten validation rules.
EDGE_CASES = {
    "raw_patients": [
        ("P1", "  aLICE ", "o'brien", "1980-05-01", "F"),
        ("P2", "mary-jane", "SMITH", "2020-06-15", None),
        ("P3", "Cy", "Dup", "1970-01-01", "M"),
        ("P3", "Cy", "Dup", "1971-01-01", "M"),
        ("P4", "Di", "Twin", "1990-02-30", "F"),
        ("P4", "Di", "Twin", "1990-02-28", "F"),
        ("P5", "Ed", "Later", "2100-01-01", "M"),
        ("P6", None, "Noname", "1960-01-01", "M"),
        ("P7", "  ", "Blank", "2026-01-05", "F"),
        (None, "Flo", "Noid", "1950-01-01", "F"),
    ],
    "raw_visits": [
        visit("V1", "P1", icd_code=" j06.9 "),
        visit("V2", "P2", "2020-06-14", icd_code="J06.9"),
        visit("V3", "P2", "2020-06-15", provider_id="PR2", icd_code="x99"),
        visit("V4", "P1", provider_id=None),
        visit("V5", "P1", "not a date", provider_id="PR3"),
        visit("V6", "P1", provider_id="PR3", icd_code="i10"),
        visit("V6", "P4", provider_id="PR3"),
        visit("V7", "P3", provider_id="PR2"),
        visit("V8", "P9", icd_code=None),
    ],
    "raw_labs": [
        lab("V1", "glucose", "95"),
        lab("V1", "GLUCOSE", "99"),
        lab("V1", "glucose ", "101"),
        lab("V1", "a1c", None),
        lab("V2", "cbc", "4.5"),
        lab("V3", "flu", "Positive"),
        lab("V7", "cbc", "5.1"),
        lab("V8", None, "1"),
        lab("V99", "cbc", "4.9"),
    ],
    "raw_icd": [("j06.9 ", "a", "J"), ("I10", "b", "I"), ("i10", "c", "I")],
}
