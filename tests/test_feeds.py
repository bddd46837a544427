"""Tests that a restarted stream ingests exactly the new data, regardless of input layout."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from chartmill.layout import ENTITIES
from chartmill.streaming.daily_volume import stream_daily_volume
from chartmill.streaming.workbook_intake import stream_workbook_intake
from tests.comparison import assert_rows
from tests.folders import make_arrow_table, visit
from tests.xlsx_writer import text_rows_xml, build_workbook

INPUT_BATCHES = [
    make_arrow_table(
        "raw_visits", [visit(f"V{n}", location=location) for n, location in rows]
    )
    for rows in (
        [(1, "North"), (2, "North")],
        [(2, "North"), (3, "North"), (4, "South Side")],
    )
]


def partitioned(folder: Path, part: int) -> None:
    pq.write_to_dataset(
        INPUT_BATCHES[part], folder / "raw_visits.parquet", ["location"]
    )


def untidy_csv(folder: Path, part: int) -> None:
    (folder / "raw_visits.csv").mkdir(exist_ok=True)
    table = INPUT_BATCHES[part].rename_columns(
        [f" {c.upper()}" for c in INPUT_BATCHES[0].column_names]
    )
    pyarrow.csv.write_csv(table, folder / f"raw_visits.csv/{part}.csv")


def growing_file(folder: Path, part: int) -> None:
    pq.write_table(
        pa.concat_tables(INPUT_BATCHES[: part + 1]), folder / "raw_visits.parquet"
    )


@pytest.mark.parametrize("land", [partitioned, untidy_csv, growing_file])
def test_ingests_new_rows_without_copying_input_directories(spark, tmp_path, land):
    for batch_index, expected in enumerate(
        [[("North", 2)], [("North", 3), ("South Side", 1)]]
    ):
        land(tmp_path, batch_index)
        counts_df = stream_daily_volume(spark, str(tmp_path), f"{tmp_path}/out")
        assert_rows(counts_df, expected, "location", "visits")
    assert (tmp_path / "out/quarantine/landing").exists() == (land is growing_file)

    if land is growing_file:
        land(tmp_path, 0)
        with pytest.raises(ValueError, match="no longer holds all rows"):
            stream_daily_volume(spark, str(tmp_path), f"{tmp_path}/out")


def test_ingests_workbook_files_incrementally_and_cleans_up_temp_tables(
    spark, tmp_path
):
    landing_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    (landing_dir / "site a").mkdir(parents=True)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unpacked_before = set(checkpoint_dir.glob("*/unpacked-*"))
    for provider, expected in (("A", [("A", 1, 1)]), ("B", [("A", 1, 1), ("B", 1, 1)])):
        rows = {"visits": [["V1", "P1", provider, "2024-01-05"]]}
        sheets = {
            e.sheet: text_rows_xml([e.required, *rows.get(e.name, [])])
            for e in ENTITIES
        }
        (landing_dir / f"site a/{provider}.xlsx").write_bytes(build_workbook(sheets))
        (landing_dir / f"empty {provider}.xlsx").touch()
        assert_rows(
            stream_workbook_intake(spark, str(landing_dir), output_dir), expected
        )

    rejected_df = spark.read.parquet(f"{output_dir}/workbooks/rejected")
    assert_rows(
        rejected_df,
        [(f"empty {p}.xlsx", "UNREADABLE") for p in "AB"],
        "file_name",
        "status",
    )
    assert set(checkpoint_dir.glob("*/unpacked-*")) == unpacked_before
