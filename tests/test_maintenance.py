"""Tests that updates to stored tables are idempotent and order-independent."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from chartmill.jobs.encryption import encrypted_export
from chartmill.layout import PATIENTS, VISITS
from chartmill.maintenance import corrections
from chartmill.maintenance.backup import encrypted_star_backup
from chartmill.maintenance.code_notices import apply_code_notices, code_revalidation
from chartmill.maintenance.patient_history import merge_extracts, patient_history_merge
from chartmill.plans import validation
from chartmill.plans.star import LazyStarSchema
from chartmill.plans.validation import validate
from chartmill.quality.integrity import star_integrity_check
from chartmill.sinks.tables import stored_table, write_tables
from chartmill.sources.extracts import read_entity, read_input
from chartmill.streaming.visit_validation import stream_visit_validation
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    collect_sql_rows,
)
from tests.folders import lab, patient, visit, write_input_tables
from tests.hostile import FuzzTableGenerator


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("in"), **FuzzTableGenerator(seed=6).all()
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


def test_incremental_and_replayed_merges_produce_same_history(
    spark, input_dir, output_dir
):
    extracts_df = read_entity(spark, input_dir, PATIENTS, "patient_extracts")
    for (extract_date,) in sorted(
        extracts_df.select("extract_date").distinct().collect()
    ):
        history_table = merge_extracts(
            extracts_df.filter(F.col("extract_date") == extract_date), output_dir
        )
    assert_matches_sql(history_table.read(), input_dir, "patient_history_merge")

    merge_extracts(extracts_df, output_dir)

    assert_matches_sql(history_table.read(), input_dir, "patient_history_merge")
    quarantine_table = stored_table(
        spark, output_dir, "patient_extracts_quarantine", ["extract_date"]
    )
    valid_count = len(collect_sql_rows(input_dir, "valid_extract_rows"))
    assert quarantine_table.read().count() == extracts_df.count() - valid_count


def test_merge_rejects_late_arriving_extract(spark, input_dir, output_dir):
    extracts_df = read_entity(spark, input_dir, PATIENTS, "patient_extracts")
    history_table = merge_extracts(
        extracts_df.filter("extract_date != '2025-03-01'"), output_dir
    )
    rows_before = collect_sorted_rows(history_table.read())
    with pytest.raises(ValueError, match="2025-03-01 is older"):
        merge_extracts(extracts_df, output_dir)
    assert_rows(history_table.read(), rows_before)


def test_corrections_upsert_is_idempotent_and_order_independent(
    spark, input_dir, output_dir
):
    validation_result = validate(spark, input_dir)
    write_tables(LazyStarSchema(validation_result).tables(["fact_visit"]), output_dir)
    corrections_df = read_entity(spark, input_dir, VISITS, "visit_corrections")
    is_late = F.expr("received_at >= '2024-03-20'")
    for batch_filter in (is_late, ~is_late, ~is_late):
        corrections.upsert_corrections(
            corrections_df.filter(batch_filter), validation_result, output_dir
        )

    fact_visit_df = stored_table(spark, output_dir, "fact_visit").read()
    assert_matches_sql(fact_visit_df, input_dir, "visit_corrections_upsert")
    rejected_df = stored_table(
        spark, output_dir, "corrections_quarantine", ["correction_id"]
    ).read()
    assert set(Counter(collect_sorted_rows(rejected_df, "correction_id")).values()) == {
        1
    }
    assert set(collect_sorted_rows(rejected_df, "severity")) == {("ERROR",)}


def test_quarantined_labs_are_released_only_once(spark, input_dir, output_dir):
    outcomes = collect_sql_rows(input_dir, "quarantine_reprocess")
    released_rows = [row for row in outcomes if row["outcome"] == "RELEASED"]
    assert released_rows

    corrections.quarantine_reprocess(spark, input_dir, output_dir)
    rerun_df = corrections.reprocess_labs(spark, output_dir)

    assert rerun_df.filter("outcome = 'RELEASED'").isEmpty()
    fact_lab_df = stored_table(spark, output_dir, "fact_lab").read()
    expected_labs = collect_sql_rows(input_dir, "fact_lab") + released_rows
    assert_rows(
        fact_lab_df, [map(row.get, fact_lab_df.columns) for row in expected_labs]
    )
    compared_columns = (
        "visit_id",
        "test_name",
        "test_value",
        "received_at",
        "source_rows",
    )
    assert_rows(
        stored_table(spark, output_dir, "labs_quarantine").read(),
        [
            (*map(row.get, compared_columns), row["outcome"])
            for row in outcomes
            if row not in released_rows
        ],
        *compared_columns,
        "quarantine_rule",
    )


def test_reprocess_labs_filters_visits_before_join(
    spark, tmp_path, output_dir, monkeypatch
):
    visits = [visit(f"V{n}") for n in range(1000)]
    input_dir = write_input_tables(
        tmp_path / "in", raw_visits=visits, raw_labs=[lab("V1"), lab("V1")]
    )
    table_names = ["fact_visit", "fact_lab", "labs_quarantine"]
    write_tables(
        LazyStarSchema(validate(spark, input_dir)).tables(table_names), output_dir
    )
    original_lab_rules = validation.lab_rules
    join_input_counts = []

    def lab_rules_spy(visits_df):
        join_input_counts.append(visits_df.count())
        return original_lab_rules(visits_df)

    monkeypatch.setattr(validation, "lab_rules", lab_rules_spy)
    outcomes_df = corrections.reprocess_labs(spark, output_dir)

    assert_rows(
        outcomes_df, [("V1", 2, "RELEASED")], "visit_id", "source_rows", "outcome"
    )
    assert max(join_input_counts) < 10


def test_metrics_refresh_removes_providers_without_visits(spark, tmp_path, output_dir):
    input_dir = write_input_tables(
        tmp_path / "in",
        raw_visits=[visit("V1", provider_id="A"), visit("V2", provider_id="B")],
        visit_corrections=[
            visit("V1", provider_id="B", correction_id=1),
            visit("V2", provider_id="B", correction_id=2),
            visit("V3", provider_id="C", correction_id=3),
        ],
    )
    expected_changes = [("A", 1, 0, 1, 0), ("B", 1, 1, 0, 2), ("C", 0, 1, 0, 1)]
    assert_rows(
        corrections.provider_metrics_refresh(spark, input_dir, output_dir),
        expected_changes,
    )
    assert_rows(
        corrections.refresh_provider_metrics(spark, output_dir), expected_changes
    )
    assert_rows(
        stored_table(spark, output_dir, "provider_metrics").read(), [("B", 2), ("C", 1)]
    )


def test_code_notices_update_only_icd_valid_flag(spark, input_dir, output_dir):
    updated_flags = {
        v["visit_id"]: v["icd_valid_flag"]
        for v in collect_sql_rows(input_dir, "code_revalidation")
    }
    expected = [
        (
            v
            | {"icd_valid_flag": updated_flags.get(v["visit_id"], v["icd_valid_flag"])}
        ).values()
        for v in collect_sql_rows(input_dir, "fact_visit")
    ]
    assert (
        code_revalidation(spark, input_dir, output_dir).count()
        == len(updated_flags)
        > 0
    )
    assert apply_code_notices(
        read_input(spark, input_dir, "icd_changes"), output_dir
    ).isEmpty()
    assert_rows(stored_table(spark, output_dir, "fact_visit").read(), expected)


def test_corrections_and_metrics_refresh_apply_to_streaming_output(
    spark, input_dir, output_dir
):
    stream_visit_validation(spark, input_dir, output_dir)
    changes_df = corrections.provider_metrics_refresh(spark, input_dir, output_dir)
    assert_matches_sql(changes_df, input_dir, "provider_metrics_refresh")


def test_patient_history_is_readable_as_plain_parquet(spark, input_dir, output_dir):
    patient_history_merge(spark, input_dir, output_dir)
    history_df = spark.read.parquet(f"{output_dir}/curated/dim_patient_history")
    assert_matches_sql(history_df, input_dir, "patient_history_merge")
