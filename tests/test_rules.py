"""Tests for the rule chain and the ten standard rules, with one row per failure mode."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest

from chartmill.operators.rules import (
    WARN,
    Rule,
    apply_rules,
    not_null,
    unique,
    unique_collapsing,
)
from chartmill.plans.settings import RunSettings
from chartmill.plans.star import load_star_schema
from chartmill.plans.validation import validate
from tests.comparison import assert_rows, collect_sorted_rows
from tests.folders import EDGE_CASES, patient, visit, write_input_tables


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def violations(spark, input_dir, **settings) -> list[int]:
    summary_df = validate(spark, input_dir, RunSettings(**settings)).summary()
    return [row.violations for row in sorted(summary_df.collect())]


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("edge"), **EDGE_CASES)


@pytest.fixture(scope="module")
def star(spark, edge_dir):
    return load_star_schema(spark, edge_dir)


def test_warnings_keep_rows_and_errors_short_circuit(spark):
    df = spark.sql(
        "VALUES (1, -1), (2, -200), (2, 5), (3, NULL), (4, 7), (4, 7) AS t(id, amount)"
    )
    rules = [
        Rule("NEGATIVE", "amount < 0", WARN),
        Rule("it's HUGE", "abs(amount) > 100"),
        unique("TWIN", ["id"]),
        not_null("NO_ID", ["id"]),
    ]
    result = apply_rules(df, rules)
    assert_rows(result.kept(), [(1, -1), (2, 5), (3, None)])
    assert_rows(
        result.quarantined(),
        [(1, -1, "NEGATIVE", "WARN"), (2, -200, "NEGATIVE", "WARN")]
        + [(2, -200, "it's HUGE", "ERROR")]
        + [(4, 7, "TWIN", "ERROR")] * 2,
    )
    count_columns = ("rule_no", "rows_checked", "violations")
    assert_rows(
        result.counts(), [(1, 6, 2), (2, 6, 1), (3, 5, 2), (4, 3, 0)], *count_columns
    )
    independent_counts_df = apply_rules(df, rules, independent=True).counts()
    assert_rows(
        independent_counts_df,
        [(1, 6, 2), (2, 6, 1), (3, 6, 4), (4, 6, 0)],
        *count_columns,
    )


def test_collapsing_duplicates_preserves_valid_rows_and_counts(spark):
    df = spark.sql(
        """VALUES (1, -1), (2, -200), (2, 5), (3, -4), (3, 4), (4, 7), (4, 7), (5, NULL), (6, 50)
           AS t(id, `net.amount`)"""
    )
    error_rule = Rule("HUGE", "abs(`net.amount`) > 9")
    warn_rule = Rule("MINUS", "`net.amount` < 0", WARN)
    baseline = apply_rules(df, [error_rule, unique("TWIN", ["id"]), warn_rule])
    collapsed = apply_rules(
        df, [error_rule, unique_collapsing("TWIN", ["id"]), warn_rule]
    )
    assert_rows(collapsed.kept(), collect_sorted_rows(baseline.kept()))
    assert_rows(collapsed.counts(), collect_sorted_rows(baseline.counts()))
    with pytest.raises(ValueError, match="collapsed"):
        collapsed.quarantined()
    with pytest.raises(ValueError, match="only follow plain ERROR"):
        apply_rules(df, [warn_rule, unique_collapsing("TWIN", ["id"])])


def test_rejects_invalid_severity_and_empty_rule_chain(spark):
    with pytest.raises(ValueError, match="severity"):
        Rule("ODD", "true", "FATAL")
    with pytest.raises(ValueError, match="At least one"):
        apply_rules(spark.range(1), [])


def test_counts_violations_per_rule(spark, edge_dir):
    assert violations(spark, edge_dir) == [3, 2, 1, 2, 2, 1, 2, 2, 2, 2]


def test_future_date_check_uses_run_time(spark, edge_dir):
    assert (
        violations(spark, edge_dir, run_time=datetime(2026, 1, 4, 23, 59, 59))[2] == 2
    )


def test_compat_allows_missing_names(spark, edge_dir):
    assert violations(spark, edge_dir, compat=True) == [2, 2, 1, 2, 2, 1, 1, 2, 2, 2]


def test_compat_nulls_out_of_range_dates_and_matches_missing_icd_code(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        raw_patients=[patient("P1", born="2999-01-01")],
        raw_visits=[visit("V1", icd_code=None)],
        raw_icd=[("N/A", "no code", None)],
    )
    assert violations(spark, input_dir) == [0, 0, 1, 0, 0, 0, 0, 0, 0, 1]
    assert violations(spark, input_dir, compat=True) == [1, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_patient_is_retained_when_duplicate_fails_earlier_rule(star):
    expected = [
        (sha256("P1"), "A*****", "O*****", date(1980, 5, 1)),
        (sha256("P2"), "M*****", "S*****", date(2020, 6, 15)),
        (sha256("P4"), "D*****", "T*****", date(1990, 2, 28)),
        (sha256("P7"), None, "B*****", date(2026, 1, 5)),
    ]
    assert_rows(star.dim_patient, expected, *star.dim_patient.columns[:4])


def test_visits_with_unknown_patients_or_codes_are_retained(star):
    expected = [
        ("V1", "J06.9", True, sha256("P1")),
        ("V3", "X99", False, sha256("P2")),
        ("V7", "I10", True, None),
        ("V8", None, False, None),
    ]
    columns = ("visit_id", "icd_code", "icd_valid_flag", "patient_id_hash")
    assert_rows(star.fact_visit, expected, *columns)


def test_quarantined_visits_keep_values_as_of_failed_rule(star):
    expected = [
        ("V2", "J06.9", date(2020, 6, 15), "VISIT_BEFORE_DOB"),
        ("V3", "X99", None, "INVALID_ICD_CODE"),
        ("V4", "I10", None, "NULL_VIOLATION"),
        ("V5", "I10", None, "NULL_VIOLATION"),
        ("V6", "i10", None, "DUPLICATE_RECORD"),
        ("V6", "I10", None, "DUPLICATE_RECORD"),
        ("V8", None, None, "INVALID_ICD_CODE"),
    ]
    columns = ("visit_id", "icd_code", "date_of_birth", "quarantine_rule")
    assert_rows(star.table("visits_quarantine"), expected, *columns)


def test_errors_cascade_to_labs_but_warnings_do_not(star):
    expected = [
        ("V1", "GLUCOSE ", sha256("P1")),
        ("V3", "FLU", sha256("P2")),
        ("V7", "CBC", None),
    ]
    assert_rows(star.fact_lab, expected, "visit_id", "test_name", "patient_id_hash")


def test_metrics_count_valid_visits_only(star):
    assert star.table("provider_metrics").collect() == [("PR1", 2), ("PR2", 2)]
    codes = [None, "I10", "J06.9", "X99"]
    assert star.table("diagnosis_metrics").collect() == [(code, 1) for code in codes]
