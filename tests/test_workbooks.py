"""Tests for the workbook jobs: cell parsing and round trips of known records through XLSX files.

The corrupt files used here are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartmill.functions.text import MISSING_TOKENS
from chartmill.intake import workbooks
from chartmill.layout import ENTITIES
from chartmill.sources import xlsx
from chartmill.streaming.workbook_intake import stream_workbook_intake
from tests import by_hand
from tests.comparison import assert_rows, collect_sql_rows
from tests.folders import KEY, DEFAULT_RECEIVED_AT, make_arrow_table, write_input_tables
from tests.hostile import FuzzTableGenerator
from tests.xlsx_writer import text_rows_xml, build_workbook, build_zip

HEADERS_ONLY = {
    entity.sheet: text_rows_xml([list(entity.required)]) for entity in ENTITIES
}


def write_workbook_input(input_dir, contents: list[bytes]) -> str:
    """Write the workbooks input table, using each file's index as its ID."""
    rows = [
        (i, "site.xlsx", DEFAULT_RECEIVED_AT + timedelta(i), data)
        for i, data in enumerate(contents)
    ]
    return write_input_tables(input_dir, workbooks=rows)


def generate_site_records(seed: int) -> dict[str, list[tuple]]:
    """Generate a site's synthetic records, keyed by raw table and limited to workbook columns."""
    tables = FuzzTableGenerator(seed).all()
    return {
        entity.table: [
            tuple(row.values())[: len(entity.columns)]
            for row in make_arrow_table(
                entity.table, tables[entity.table][seed % 3 :: 3]
            ).to_pylist()
        ]
        for entity in ENTITIES
    }


def build_messy_workbook(records: dict[str, list[tuple]], seed: int) -> bytes:
    """Build a workbook with shuffled columns, unnormalized headers and every other sheet as CSV."""
    rng, sheets = random.Random(seed), {}
    for sheet_idx, entity in enumerate(ENTITIES):
        column_order = rng.sample(range(len(entity.columns)), len(entity.columns))
        header = [f" {name.upper()}" for name in entity.columns]
        rows = [
            [row[i] for i in column_order] for row in [header, *records[entity.table]]
        ]
        if (sheet_idx + seed) % 2:
            rows = [[csv_line(row)] for row in rows]
        sheets[f"{entity.sheet} "] = text_rows_xml(rows)
    return build_workbook(sheets)


def csv_line(values: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.fixture(scope="module")
def sites() -> list[dict]:
    """Return records for three distinct sites, an empty site and a duplicate of the first."""
    distinct_sites = [generate_site_records(seed) for seed in (3, 4, 5)]
    return [
        *distinct_sites,
        {entity.table: [] for entity in ENTITIES},
        distinct_sites[0],
    ]


@pytest.fixture(scope="module")
def delivered(tmp_path_factory, sites) -> str:
    """Return an input directory with one workbook per site, followed by an unreadable file."""
    contents = [
        build_messy_workbook(records, seed) for seed, records in enumerate(sites[:-1])
    ]
    return write_workbook_input(
        tmp_path_factory.mktemp("delivered"), [*contents, contents[0], b"oops"]
    )


def test_reads_all_cell_types_as_text(spark, tmp_path):
    shared_strings_xml = """<si><t> pad </t></si>
        <si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si><si/>"""
    rows_xml = """
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c>
            <c t="s"><v>2</v></c></row>
        <row><c><v>1010000001</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c></row>
        <row r="7"><c t="str"><f>A2</f><v>sum</v></c><c><f>1/8</f><v>0.125</v></c></row>
        <row r="8"><c s="1"><v>45000.999999</v></c><c s="2"><v>2</v></c><c s="3"><v>2</v></c></row>
        <row r="9"><c s="1"><v>1E+99</v></c><c t="d"><v>2024-01-05T10:00:00</v></c></row>
        <row r="10"><c r="A10" s="1"/><c r="B10" t="inlineStr"><is><t/></is></c></row>
        <row r="11"><c r="AB11" t="s" s="1"><v>1</v></c></row>"""
    date1904_workbook = build_workbook(
        {"Mac": '<row><c s="2"><v>1</v></c></row>'},
        options='<workbookPr date1904="1"/>',
    )
    input_dir = write_workbook_input(
        tmp_path,
        [
            build_workbook({" Any ": rows_xml, "Empty": ""}, shared_strings_xml),
            date1904_workbook,
        ],
    )
    assert_rows(
        workbooks.workbook_cells(spark, input_dir),
        [
            (0, " Any ", 2, [" pad ", None, "rich"]),
            (0, " Any ", 3, ["1010000001", "TRUE", "#N/A"]),
            (0, " Any ", 7, ["sum", "0.125"]),
            (0, " Any ", 8, ["2023-03-16 00:00:00", "1900-01-01 00:00:00", "2"]),
            (0, " Any ", 9, ["1E+99", "2024-01-05 10:00:00"]),
            (0, " Any ", 11, [None] * 27 + ["rich"]),
            (1, "Mac", 1, ["1904-01-02 00:00:00"]),
        ],
    )


def test_unreadable_files_are_skipped_and_reported(spark, tmp_path):
    valid_file = build_workbook({"One": text_rows_xml([["x"]])})
    corrupt_files = [
        b"",
        b"export failed",
        valid_file[:-30],
        build_zip({"notes.txt": "not a workbook"}),
        build_workbook({"One": text_rows_xml([["x"]]), "Two": "<row>"}),
        build_workbook({"One": '<row><c t="s"><v>5</v></c></row>'}),
        build_workbook({"One": '<row><c r="ZZZZZZZ1"><v>5</v></c></row>'}),
    ]
    cells_df = workbooks.workbook_cells(
        spark,
        write_workbook_input(tmp_path, [valid_file, *corrupt_files]),
        f"{tmp_path}/out",
    )
    assert_rows(cells_df, [(0, "One", 1, ["x"])])
    assert spark.read.parquet(f"{tmp_path}/out/intake/unreadable").count() == len(
        corrupt_files
    )


def test_reports_first_error_per_workbook(spark, tmp_path):
    duplicate_header = text_rows_xml([["visit_id,test_name,test_value, TEST_NAME"]])
    without_labs = {
        name: rows for name, rows in HEADERS_ONLY.items() if name != "Lab Results"
    }
    cases = [
        (HEADERS_ONLY, "ACCEPTED", None),
        ({"Visit Data\t": ""} | HEADERS_ONLY, "ACCEPTED", None),
        (HEADERS_ONLY | {"Visit Data\t": ""}, "MISSING_COLUMN", "visits"),
        (
            HEADERS_ONLY | {"Icd_reference": text_rows_xml([['code,"x']])},
            "MISSING_COLUMN",
            "icd",
        ),
        (
            HEADERS_ONLY | {"Patient Data": "", "Lab Results": duplicate_header},
            "HEADER_CLASH",
            "labs",
        ),
        (
            without_labs | {"lab results": "", "Patient Data": ""},
            "MISSING_SHEET",
            "labs",
        ),
        ({}, "MISSING_SHEET", "patients"),
    ]
    input_dir = write_workbook_input(
        tmp_path, [*(build_workbook(sheets) for sheets, _, _ in cases), b""]
    )
    expected = [(i, status, entity) for i, (_, status, entity) in enumerate(cases)]
    expected.append((len(cases), "UNREADABLE", None))
    status_df = workbooks.workbook_intake_check(spark, input_dir)
    assert_rows(status_df, expected, "workbook_id", "status", "entity")


def test_extra_columns_propagate_to_star_schema_regardless_of_name(spark, tmp_path):
    def build_site_workbook(**tables: list[str]) -> bytes:
        sheet_by_entity = {entity.name: entity.sheet for entity in ENTITIES}
        sheets = {
            sheet_by_entity[name]: text_rows_xml([*zip(lines)])
            for name, lines in tables.items()
        }
        return build_workbook(HEADERS_ONLY | sheets)

    header = "visit_id,patient_id,provider_id,visit_date,icd_code"
    valid_fields = "P1,PR1,2024-01-10,I10"
    north_workbook = build_site_workbook(
        patients=[
            f"{','.join(ENTITIES[0].columns)},phone",
            "P1,Ann,Lee,1980-05-01,F,555",
        ],
        visits=[
            f"{header}, Severity ,normal_code,last_name,test_name",
            f"V1,{valid_fields},mild,X,Lee,own",
            f"V2,{valid_fields},N/A,,Lee,",
            "V3,P1,PR1,never,I10,lost,lost,Lee,lost",
        ],
        icd=["diagnosis,icd10,a.`b", "flu,i10,007", "cold,,"],
    )
    south_workbook = build_site_workbook(
        visits=[
            f"{header},SEVERITY,_born_at,unfilled",
            f"V4,{valid_fields}, bad ,2030-01-01,",
        ],
        labs=[
            "visit_id,test_name,test_value,unit,patient_id",
            "V1,cbc,4,g,P9",
            "V3,cbc,4,g,P9",
        ],
    )
    output_dir = f"{tmp_path}/out"
    input_dir = write_workbook_input(tmp_path, [north_workbook, south_workbook])

    assert_rows(
        workbooks.workbook_extra_columns(spark, input_dir, output_dir, key=KEY),
        [
            ("fact_visit", "V1", None, "severity", "mild"),
            ("fact_visit", "V1", None, "normal_code", "X"),
            ("fact_visit", "V1", None, "test_name", "own"),
            ("fact_visit", "V4", None, "severity", " bad "),
            ("fact_visit", "V4", None, "_born_at", "2030-01-01"),
            ("fact_lab", "V1", "CBC", "unit", "g"),
            ("dim_icd", "I10", None, "diagnosis", "flu"),
            ("dim_icd", "I10", None, "a.`b", "007"),
            ("dim_icd", None, None, "diagnosis", "cold"),
        ],
    )
    fact_table = pq.read_table(f"{output_dir}/curated/fact_visit")
    assert_rows(
        fact_table, [("I10", True, None)] * 3, "icd_code", "icd_valid_flag", "unfilled"
    )
    assert (
        "phone" not in pq.read_table(f"{output_dir}/curated/dim_patient").column_names
    )
    quarantine_table = pq.read_table(f"{output_dir}/quarantine/visits_quarantine")
    assert_rows(quarantine_table, [("ERROR", "lost")], "severity", "extra:severity")


def test_ingest_round_trips_records(spark, sites, delivered):
    expected = [
        (
            workbook_id,
            entity.name,
            row_no,
            False,
            [None if v in MISSING_TOKENS else v for v in row],
        )
        for workbook_id, records in enumerate(sites)
        for entity in ENTITIES
        for row_no, row in enumerate(records[entity.table], 2)
    ]
    assert_rows(workbooks.workbook_ingest(spark, delivered), expected)


def test_each_workbook_is_validated_independently(spark, sites, delivered, tmp_path):
    expected = [
        (workbook_id, *row.values())
        for workbook_id, records in enumerate(sites)
        for row in collect_sql_rows(
            write_input_tables(tmp_path / str(workbook_id), **records),
            "validation_summary",
        )
    ]
    assert_rows(
        workbooks.workbook_validation_summary(spark, delivered, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/labs_quarantine")
    assert_rows(
        quarantine_df.groupBy("workbook_id", "quarantine_rule").count(),
        [
            (workbook_id, rule, n)
            for workbook_id, _, entity, rule, _, _, n in expected
            if entity == "labs" and n
        ],
    )


def test_batch_run_combines_workbooks_into_one_star_schema(spark, sites, tmp_path):
    (tmp_path / "files/north").mkdir(parents=True)
    for seed, records in enumerate(sites):
        (tmp_path / f"files/north/{seed}.xlsx").write_bytes(
            build_messy_workbook(records, seed)
        )
    (tmp_path / "files/a+b 100%.xlsx").write_bytes(b"oops")
    (tmp_path / "files/empty.xlsx").write_bytes(b"")
    combined = {
        e.table: [row for records in sites for row in records[e.table]]
        for e in ENTITIES
    }
    combined_dir = write_input_tables(tmp_path / "pooled", **combined)
    last_names = {
        p["patient_id_hash"]: p["last_name"]
        for p in collect_sql_rows(combined_dir, "dim_patient")
    }
    lab_counts = Counter(
        row["visit_id"] for row in collect_sql_rows(combined_dir, "fact_lab")
    )

    visits_df = workbooks.workbook_batch_run(
        spark, f"{tmp_path}/files", f"{tmp_path}/out", key=KEY
    )

    expected = [
        (
            *map(v.get, visits_df.columns[:-2]),
            last_names.get(v["patient_id_hash"]),
            lab_counts[v["visit_id"]],
        )
        for v in collect_sql_rows(combined_dir, "fact_visit")
    ]
    assert_rows(visits_df, expected)
    rejected_df = spark.read.parquet(f"{tmp_path}/out/intake/rejected")
    expected_rejected = [("a+b 100%.xlsx", "UNREADABLE"), ("empty.xlsx", "UNREADABLE")]
    assert_rows(rejected_df, expected_rejected, "file_name", "status")


def test_stream_deduplicates_redelivered_workbook(spark, sites, delivered, tmp_path):
    visit_counts = Counter()
    workbook_counts = Counter()
    for workbook_id, records in enumerate(sites[:-1]):
        for row in collect_sql_rows(
            write_input_tables(tmp_path / str(workbook_id), **records),
            "provider_metrics",
        ):
            visit_counts[row["provider_id"]] += row["total_visits"]
            workbook_counts[row["provider_id"]] += 1

    totals_df = stream_workbook_intake(spark, delivered, f"{tmp_path}/out")

    assert_rows(
        totals_df,
        [
            (provider, visit_counts[provider], workbook_counts[provider])
            for provider in visit_counts
        ],
    )
    workbooks_dir = f"{tmp_path}/out/workbooks"
    assert (
        spark.read.parquet(f"{workbooks_dir}/curated/fact_visit").count()
        == visit_counts.total()
    )
    assert_rows(
        spark.read.parquet(f"{workbooks_dir}/rejected"), [("UNREADABLE",)], "status"
    )


def test_sample_workbooks_match_reference_loader(spark, sample_dir):
    input_dir = Path(sample_dir).with_name("sf0.1")
    expected_statuses, expected_records = [], []
    for file in pq.read_table(input_dir / "workbooks.parquet").to_pylist():
        try:
            workbook = xlsx.Workbook(file["file_bytes"])
            sheets = [(name, list(rows)) for name, rows in workbook.sheets()]
        except xlsx.CORRUPT_FILE_ERRORS:
            status, entity, records = "UNREADABLE", None, []
        else:
            status, entity, records = by_hand.load_workbook(sheets)
        expected_statuses.append(
            (file["workbook_id"], file["file_name"], status, entity)
        )
        expected_records += [(file["workbook_id"], *record) for record in records]

    assert len({status for _, _, status, _ in expected_statuses}) == 5
    assert_rows(
        workbooks.workbook_intake_check(spark, str(input_dir)), expected_statuses
    )
    assert_rows(workbooks.workbook_ingest(spark, str(input_dir)), expected_records)
