"""Tests for batch run outputs."""

from __future__ import annotations

import csv
import inspect
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartmill.catalog import JOBS
from chartmill.operators.columns import SchemaError
from chartmill.plans.settings import RunSettings
from chartmill.plans.star import load_star_schema
from tests.comparison import assert_rows, collect_sorted_rows
from tests.folders import (
    EDGE_CASES,
    make_arrow_table,
    lab,
    patient,
    visit,
    write_input_tables,
)

CLEAN_INPUT = {
    "raw_patients": [patient("P1")],
    "raw_visits": [visit("V1")],
    "raw_labs": [lab("V1")],
    "raw_icd": [("I10", "b", "I")],
}


def test_accepts_unnormalized_headers_and_extra_columns(spark, tmp_path):
    tables = {}
    for name, rows in CLEAN_INPUT.items():
        table = make_arrow_table(name, rows).append_column(
            "site.note", pa.array(["kept"])
        )
        tables[name] = table.rename_columns(
            [f" {c.upper()}" for c in table.column_names]
        )
    star = load_star_schema(spark, write_input_tables(tmp_path, **tables))
    for df in (star.fact_visit, star.fact_lab, star.dim_icd):
        assert_rows(df, [("kept",)], "site.note")
    assert "site.note" not in star.dim_patient.columns


def test_code_column_takes_precedence_over_icd_code(spark, tmp_path):
    codes = pa.table({"icd_code": ["old"], "code": [" i10"]})
    dim_icd_df = load_star_schema(
        spark, write_input_tables(tmp_path, raw_icd=codes)
    ).dim_icd
    assert dim_icd_df.first().asDict() == {"source_icd_code": "old", "icd_code": "I10"}


@pytest.mark.parametrize(
    ("settings", "name", "key"),
    [
        (RunSettings(mask_names=False), "Ann", "patient_id_hash"),
        (RunSettings(hash_ids=False), "A*****", "patient_id"),
    ],
)
def test_name_masking_and_id_hashing_can_be_disabled_independently(
    spark, tmp_path, settings, name, key
):
    star = load_star_schema(
        spark, write_input_tables(tmp_path, **CLEAN_INPUT), settings
    )
    assert star.dim_patient.first().first_name == name
    for df in (star.dim_patient, star.fact_visit, star.fact_lab):
        assert [column for column in df.columns if column.startswith("patient_id")] == [
            key
        ]


def test_csv_and_parquet_extracts_produce_same_star_schema(spark, tmp_path):
    tables = EDGE_CASES | {"raw_visits": [visit("V1", reason_for_visit='a, "b"\nc')]}
    for name, rows in tables.items():
        table = make_arrow_table(name, rows)
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [table.column_names, *collect_sorted_rows(table)]
            )
    csv_star = load_star_schema(spark, str(tmp_path))
    parquet_star = load_star_schema(
        spark, write_input_tables(tmp_path / "parquet", **tables)
    )
    for name in ("dim_patient", "fact_visit", "fact_lab"):
        assert_rows(csv_star.table(name), collect_sorted_rows(parquet_star.table(name)))


def jobs_with_parameters(*param_names: str) -> list[str]:
    return [
        job
        for job in JOBS
        if set(param_names) <= set(inspect.signature(JOBS[job]).parameters)
    ]


def test_flags_zero_negative_and_extreme_lab_values_as_implausible(spark, tmp_path):
    values = ["100"] * 6 + ["1", "0", "-100", "2001"]
    input_dir = write_input_tables(
        tmp_path,
        raw_visits=[visit(f"V{n}") for n in range(len(values))],
        raw_labs=[lab(f"V{n}", test_value=value) for n, value in enumerate(values)],
    )
    result_df = JOBS["implausible_lab_values"](spark, input_dir)
    assert_rows(result_df, zip([1.0, 0.0, -100.0, 2001.0]), "result_value")
