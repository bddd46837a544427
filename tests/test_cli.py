"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartmill.catalog import JOBS
from chartmill.cli import main
from tests.comparison import collect_sorted_rows
from tests.folders import EDGE_CASES, KEY, OTHER_KEY, visit, write_input_tables


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_every_job_appears_in_describe_output_and_readme(capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name in JOBS:
        main(["describe", name])
        assert name in capsys.readouterr().out and name in readme


@pytest.mark.usefixtures("spark")
def test_export_decrypts_only_with_matching_key(tmp_path):
    input_dir = write_input_tables(tmp_path / "in", **EDGE_CASES)
    (tmp_path / "key").write_text(f"{KEY.hex()}\n")
    key_args = ["--key-file", f"{tmp_path}/key"]
    run_args = [
        "--output",
        f"{tmp_path}/out",
        "--run-time",
        "2021-01-01",
        "--keep-names",
        *key_args,
    ]

    main(["run", "encrypted_export", input_dir, *run_args])
    main(
        ["decrypt", f"{tmp_path}/out/encrypted/curated", f"{tmp_path}/plain", *key_args]
    )

    patients = pq.read_table(tmp_path / "plain/curated/dim_patient")
    expected = [(name, date(2021, 1, 1)) for name in ("Alice", "Di", "Mary-Jane")]
    assert collect_sorted_rows(patients, "first_name", "effective_from") == expected

    (tmp_path / "key").write_text(OTHER_KEY.hex())
    with pytest.raises(SystemExit, match="key is wrong"):
        main(
            [
                "decrypt",
                f"{tmp_path}/out/encrypted/curated",
                f"{tmp_path}/refused",
                *key_args,
            ]
        )


@pytest.mark.usefixtures("spark")
def test_compaction_makes_corrections_visible_to_parquet_readers(tmp_path):
    corrections = [visit("V1", provider_id="PR2", correction_id=1)]
    input_dir = write_input_tables(
        tmp_path / "in", raw_visits=[visit("V1")], visit_corrections=corrections
    )
    output_args = ["--output", f"{tmp_path}/out", "--save", f"{tmp_path}/result"]

    main(["run", "visit_corrections_upsert", input_dir, *output_args])
    main(["compact", f"{tmp_path}/out", "fact_visit", f"{tmp_path}/compacted"])

    for path in ("result", "compacted"):
        assert collect_sorted_rows(pq.read_table(tmp_path / path), "provider_id") == [
            ("PR2",)
        ]
