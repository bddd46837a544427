"""Streaming output must match the batch result for any arrival order and after a failure."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartmill.layout import ENTITIES
from chartmill.plans.validation import validate
from chartmill.streaming import (
    daily_volume,
    feeds,
    lab_matching,
    patient_upsert,
    visit_validation,
    workbook_intake,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.folders import (
    DEFAULT_RECEIVED_AT,
    make_arrow_table,
    visit,
    write_input_tables,
)
from tests.hostile import FuzzTableGenerator
from tests.xlsx_writer import text_rows_xml, build_workbook

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def tables():
    return FuzzTableGenerator(seed=7).all()


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory, tables):
    return write_input_tables(tmp_path_factory.mktemp("in"), **tables)


@pytest.fixture(autouse=True)
def fail_once_before_a_commit(monkeypatch):
    """Fail the second micro-batch once, after it writes its output, to force a replay."""
    start_stream = feeds.start_stream
    failed_batch_ids = []

    def start_failing_stream(stream_df, write_batch, *args):
        def write_batch_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("made-up failure")

        return start_stream(stream_df, write_batch_and_fail, *args)

    monkeypatch.setattr(feeds, "start_stream", start_failing_stream)


def stream_shuffled_batches(
    landing_dir: Path, tables: dict[str, list], start_query: Callable
) -> None:
    """Write each table to its own directory in shuffled batches, running the query after each."""
    shuffled = {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }
    for batch_idx in range(NUM_BATCHES):
        for name, rows in shuffled.items():
            (landing_dir / name).mkdir(exist_ok=True)
            batch_table = make_arrow_table(name, rows[batch_idx::NUM_BATCHES])
            pq.write_table(batch_table, landing_dir / name / f"{batch_idx}.parquet")
        if batch_idx == 1:
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_late_duplicates_retract_published_visits(spark, tables, input_dir, tmp_path):
    validated = validate(spark, input_dir)
    output_dir = f"{tmp_path}/out"
    stream_shuffled_batches(
        tmp_path,
        {"raw_visits": tables["raw_visits"]},
        lambda: visit_validation.start_visit_validation(
            spark,
            f"{tmp_path}/raw_visits",
            validated.births(),
            validated.codes,
            output_dir,
        ),
    )
    fact_table, quarantine_table = visit_validation.open_visit_tables(spark, output_dir)
    assert_matches_sql(fact_table.read(), input_dir, "fact_visit")
    assert_matches_sql(
        quarantine_table.read().drop("arrival"), input_dir, "visits_quarantine"
    )


def test_on_time_record_clears_late_visit_status(spark, tables, tmp_path):
    visits = tables["raw_visits"] + [
        v | {"received_at": DEFAULT_RECEIVED_AT} for v in tables["raw_visits"]
    ]
    output_dir = f"{tmp_path}/out"
    stream_shuffled_batches(
        tmp_path,
        {"raw_visits": visits},
        lambda: daily_volume.start_daily_volume(
            spark, f"{tmp_path}/raw_visits", output_dir
        ),
    )
    counts_df = (
        daily_volume.open_volume_table(spark, output_dir).read().drop("last_batch")
    )
    input_dir = write_input_tables(tmp_path / "in", raw_visits=visits)
    assert_matches_sql(counts_df, input_dir, "stream_daily_volume")


def test_labs_match_visits_in_any_arrival_order(spark, tables, input_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    stream_shuffled_batches(
        tmp_path,
        {name: tables[name] for name in ("raw_labs", "raw_visits")},
        lambda: lab_matching.start_lab_matching(
            spark, f"{tmp_path}/raw_labs", f"{tmp_path}/raw_visits", output_dir
        ),
    )
    assert_matches_sql(
        lab_matching.read_matches(spark, output_dir),
        input_dir,
        "stream_lab_visit_match",
    )


def test_patient_reverts_to_previous_version_when_duplicate_arrives(
    spark, tables, input_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    stream_shuffled_batches(
        tmp_path,
        {"patient_extracts": tables["patient_extracts"]},
        lambda: patient_upsert.start_patient_upsert(
            spark, f"{tmp_path}/patient_extracts", output_dir
        ),
    )
    current_df = patient_upsert.open_current_patients_table(spark, output_dir).read()
    assert_matches_sql(current_df, input_dir, "stream_patient_upsert")


def test_deduplicates_workbooks_across_batches(spark, tmp_path):
    def build_provider_workbook(provider: str) -> bytes:
        rows = {
            "visits": [
                ["V1", "P1", provider, "2024-01-05"],
                ["V2", "P1", "ALL", "2024-01-05"],
            ]
        }
        return build_workbook(
            {
                e.sheet: text_rows_xml([e.required, *rows.get(e.name, [])])
                for e in ENTITIES
            }
        )

    contents = [build_provider_workbook("A")] * 5 + [
        build_provider_workbook(provider) for provider in "BCDE"
    ]
    output_dir = f"{tmp_path}/out"
    stream_shuffled_batches(
        tmp_path,
        {
            "workbooks": [
                (i, "site.xlsx", DEFAULT_RECEIVED_AT, data)
                for i, data in enumerate(contents)
            ]
        },
        lambda: workbook_intake.start_workbook_intake(
            spark, f"{tmp_path}/workbooks", output_dir
        ),
    )
    totals_df = (
        workbook_intake.open_provider_totals_table(spark, output_dir)
        .read()
        .drop("last_batch")
    )
    assert_rows(totals_df, [("ALL", 5, 5), *((provider, 1, 1) for provider in "ABCDE")])
    assert (
        spark.read.parquet(f"{output_dir}/workbooks/curated/fact_visit").count() == 10
    )


def test_reads_input_directory_in_place_and_incrementally(
    spark, tables, input_dir, tmp_path
):
    table_dir = tmp_path / "in/raw_visits.parquet"
    output_dir = tmp_path / "out"
    table_dir.mkdir(parents=True)

    def write_part_file(part: int) -> Path:
        path = table_dir / f"{part}.parquet"
        pq.write_table(
            make_arrow_table("raw_visits", tables["raw_visits"][part::4]), path
        )
        return path

    for part in range(3):
        write_part_file(part)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        daily_volume.stream_daily_volume(spark, str(table_dir.parent), str(output_dir))
    os.utime(write_part_file(3), (10**9, 10**9))

    counts_df = daily_volume.stream_daily_volume(
        spark, str(table_dir.parent), str(output_dir)
    )

    assert_matches_sql(counts_df, input_dir, "stream_daily_volume")
    assert not list(output_dir.rglob("landing"))


def test_partitioned_input_preserves_partition_column(
    spark, tables, input_dir, tmp_path
):
    extracts = make_arrow_table("patient_extracts", tables["patient_extracts"])
    pq.write_to_dataset(
        extracts, tmp_path / "patient_extracts.parquet", ["extract_date"]
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        patient_upsert.stream_patient_upsert(spark, str(tmp_path), f"{tmp_path}/out")
    current_df = patient_upsert.stream_patient_upsert(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert_matches_sql(current_df, input_dir, "stream_patient_upsert")


def test_running_query_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table("raw_visits", [visit("V1")] * 2), tmp_path / "new.parquet"
    )
    trigger_config = feeds.TriggerConfig(every="100 milliseconds")
    query = daily_volume.start_daily_volume(
        spark, str(landing_dir), output_dir, pace=trigger_config
    )
    try:
        query.processAllAvailable()
        (tmp_path / "new.parquet").rename(landing_dir / "new.parquet")
        # The first call may return after a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(
        daily_volume.open_volume_table(spark, output_dir).read(),
        [(1, 1)],
        "visits",
        "late_visits",
    )
