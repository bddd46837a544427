"""Tests that redaction and generalization mask the intended identifiers and nothing else."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from chartmill.functions.privacy import NAME_MASK, redact
from chartmill.identity.disclosure import (
    generalized_birth_dates,
    redacted_visit_reasons,
)
from tests.comparison import assert_rows, collect_sorted_rows, collect_sql_rows
from tests.folders import write_input_tables
from tests.hostile import FuzzTableGenerator


def test_redact_masks_whole_words_case_insensitively(spark):
    # All text and names are synthetic.
    cases = [
        ("ANN, ann ann; Anne", "ann", None, "*****, ***** *****; Anne"),
        ("Lee-Roy and Lee", "lee", "lee-roy", "***** and *****"),
        ("a.b axb $1\\E", "a.b", "$1\\e", "***** axb *****"),
        ("x " * 20_000 + "Ян", "", "ян", "x " * 20_000 + "*****"),
        ("İpek has chest pain", "İpek".lower(), "", "***** has chest pain"),
        (None, "ann", "lee", None),
    ]
    df = spark.createDataFrame(
        cases, "text string, a string, b string, expected string"
    )
    masked_df = df.select(
        "text", redact(F.col("text"), [F.col("a"), F.col("b")]).alias("masked")
    )
    assert_rows(masked_df, [(text, expected) for text, _, _, expected in cases])


def test_redacts_only_visit_reasons_containing_identifiers(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, **FuzzTableGenerator(seed=8).all())
    patients_by_id = {
        row["patient_id"]: row for row in collect_sql_rows(input_dir, "valid_patients")
    }
    leaking_visit_ids = {
        row["visit_id"] for row in collect_sql_rows(input_dir, "identifier_leak_scan")
    }
    expected = []
    for visit in collect_sql_rows(input_dir, "valid_visits"):
        patient = patients_by_id.get(visit["patient_id"], {})
        reason = visit["reason_for_visit"]
        terms = [
            visit["patient_id"].strip(),
            patient.get("first_name"),
            patient.get("last_name"),
        ]
        for term in sorted(filter(None, terms), key=len, reverse=True):
            pattern = rf"(?i)(?<![^\W_]){re.escape(term)}(?![^\W_])"
            reason = reason and re.sub(pattern, NAME_MASK, reason)
        expected.append(
            (visit["visit_id"], reason, visit["visit_id"] in leaking_visit_ids)
        )

    assert leaking_visit_ids
    assert_rows(redacted_visit_reasons(spark, input_dir), expected)


def test_generalized_birth_dates_satisfy_k_anonymity(spark, sample_dir):
    result = generalized_birth_dates(spark, sample_dir, min_group=3).toArrow()
    group_counts = Counter(
        collect_sorted_rows(
            result, "birth_precision", "born_from", "gender", "group_size"
        )
    )
    suppressed_count = group_counts.pop((None, None, None, None))
    assert all(
        patient_count == group[-1] >= 3 for group, patient_count in group_counts.items()
    )
    assert {group[0] for group in group_counts} == {"day", "month", "year", "decade"}
    assert suppressed_count < 0.05 * result.num_rows
