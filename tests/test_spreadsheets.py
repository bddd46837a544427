"""Tests that tables written as workbooks read back unchanged."""

from __future__ import annotations

import pytest

from chartmill.intake.workbooks import workbook_cells, workbook_ingest
from chartmill.jobs.spreadsheets import spreadsheet_export
from chartmill.layout import ENTITIES, LABS
from chartmill.sinks.workbooks import save_files, to_workbooks
from tests.comparison import assert_rows, collect_sorted_rows
from tests.folders import EDGE_CASES, patient, write_input_tables
from tests.xlsx_writer import text_rows_xml, build_workbook

# Synthetic values that need escaping or conversion to be stored in a worksheet.
EDGE_CASE_ROWS_SQL = r"""VALUES
    (' <a> & "b"\r\n😀\u0001', 0.1D + 0.2D, TIMESTAMP_NTZ '2024-03-10 02:30:01', DATE '2262-04-11',
     true),
    ('=1+1 _x000D_ _x0041\u0002', double('nan'), NULL, DATE '1900-01-01', false),
    ('007', -1e-300D, TIMESTAMP_NTZ '9999-12-31 23:59:59', NULL, NULL)
    AS t(`a.<b>`, amount, moment, day, flag)"""


def test_edge_case_values_round_trip(spark, tmp_path):
    save_files(
        to_workbooks(spark.sql(EDGE_CASE_ROWS_SQL).coalesce(1), "R&D"), str(tmp_path)
    )
    first_row_prefix = [
        ' <a> & "b"\r\n😀\x01',
        "0.30000000000000004",
        "2024-03-10 02:30:01",
    ]
    expected = [
        ("R&D", 1, ["a.<b>", "amount", "moment", "day", "flag"]),
        ("R&D", 2, [*first_row_prefix, "2262-04-11 00:00:00", "TRUE"]),
        ("R&D", 3, ["=1+1 _x000D_ _x0041\x02", "NaN", None, "1900-01-01", "FALSE"]),
        ("R&D", 4, ["007", "-1.0E-300", "9999-12-31 23:59:59"]),
    ]
    assert_rows(workbook_cells(spark, str(tmp_path)).drop("workbook_id"), expected)


def test_large_table_is_split_across_workbooks_with_headers(spark, tmp_path):
    workbooks_df = to_workbooks(
        spark.range(0, 50, numPartitions=2), "ids", rows_per_file=10
    )
    assert_rows(workbooks_df, [(10,), (10,), (5,)] * 2, "row_count")
    save_files(workbooks_df, str(tmp_path))
    expected = [(["id"],)] * 6 + [([str(number)],) for number in range(50)]
    assert_rows(workbook_cells(spark, str(tmp_path)), expected, "cells")
    with pytest.raises(ValueError, match="A sheet holds"):
        to_workbooks(spark.range(1), "ids", rows_per_file=2**20)


def test_export_isolates_quarantine_and_removes_stale_files(spark, tmp_path):
    def read_cell_values(layer: str) -> set[str]:
        cells_df = workbook_cells(spark, f"{tmp_path}/out/spreadsheets/{layer}/_files")
        return {
            text for (row,) in collect_sorted_rows(cells_df, "cells") for text in row
        }

    spreadsheet_export(
        spark, write_input_tables(tmp_path / "dirty", **EDGE_CASES), f"{tmp_path}/out"
    )
    assert {"A*****", "Noname", "P1"} & read_cell_values("curated") == {"A*****"}
    assert "Noname" in read_cell_values("quarantine")

    clean_dir = write_input_tables(tmp_path / "clean", raw_patients=[patient("P1")])
    spreadsheet_export(spark, clean_dir, f"{tmp_path}/out")
    assert [path.name.split("-")[0] for path in tmp_path.rglob("*.xlsx")] == [
        "dim_patient"
    ]


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.elsewhere.link./out", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://elsewhere/")
    try:
        with pytest.raises(ValueError, match="cannot be saved to viewfs"):
            save_files(spark.range(1), "/out/files")
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    assert not list(tmp_path.iterdir())


def test_export_fails_fast_on_unsupported_scheme(spark):
    with pytest.raises(ValueError, match="cannot be saved to ftp"):
        spreadsheet_export(spark, "no such input", "ftp://host/out")


def test_staged_tables_preserve_site_specific_columns(spark, tmp_path):
    sheets = {entity.sheet: text_rows_xml([entity.required]) for entity in ENTITIES}
    header = [" Unit", *LABS.columns, "note"]
    sheets[LABS.sheet] = text_rows_xml([header, ["mg", "V1", "a", "1", "N/A"]])
    (tmp_path / "site.xlsx").write_bytes(build_workbook(sheets))
    workbook_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/staged/labs").first().extra_columns == {
        "unit": "mg"
    }
