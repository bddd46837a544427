"""Model tests, evaluated on held-out visits and records."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from chartmill.identity.linkage import probabilistic_patient_linkage
from chartmill.models.charges import charge_model
from chartmill.models.diagnosis_codes import diagnosis_code_model
from chartmill.models.lab_names import lab_name_harmonization
from chartmill.models.missed_visits import missed_visit_model
from chartmill.models.segments import FEATURES, patient_segments
from chartmill.models.training import TRAINING_CUTOFF
from tests.comparison import assert_rows, collect_sorted_rows, collect_sql_rows
from tests.folders import lab, patient, visit, write_input_tables

LATER = "2025-08-01"


def normalize_label(text: str | None) -> str:
    return (text or "").strip().upper()


@pytest.fixture(scope="module")
def visits(sample_dir):
    return collect_sql_rows(sample_dir, "fact_visit")


def test_missed_visits_rank_above_completed_visits(spark, sample_dir, visits, tmp_path):
    scored = missed_visit_model(spark, sample_dir, str(tmp_path)).toArrow()
    expected = [
        (v["visit_id"], normalize_label(v["visit_status"]) != "COMPLETED")
        for v in visits
        if v["visit_date"] >= TRAINING_CUTOFF
        and normalize_label(v["visit_status"]) in ("COMPLETED", "CANCELLED", "NO SHOW")
    ]
    assert_rows(scored, expected, "visit_id", "missed")
    missed = scored["missed"].to_numpy()
    probability = scored["probability"].to_numpy()
    assert ((probability >= 0) & (probability <= 1)).all()
    assert (probability[missed][:, None] > probability[~missed]).mean() >= 0.62
    assert PipelineModel.load(f"{tmp_path}/models/missed_visits").stages


def test_missed_visit_model_has_no_target_leakage(spark, tmp_path):
    holdout = [
        visit("V2", "P1", LATER),
        visit("V3", "P1", LATER, visit_status="No Show"),
    ]
    input_dir = write_input_tables(
        tmp_path, raw_patients=[patient("P1")], raw_visits=[visit("V1"), *holdout]
    )
    first, second = missed_visit_model(spark, input_dir).collect()
    assert 0 <= first.probability == second.probability < 0.5


def test_charge_model_beats_median_baseline(spark, sample_dir, visits):
    billed = [
        v
        for v in visits
        if (v["billable_amount"] or 0) > 0
        and (normalize_label(v["visit_status"]), normalize_label(v["currency"]))
        == ("COMPLETED", "USD")
    ]
    median = np.median(
        [v["billable_amount"] for v in billed if v["visit_date"] < TRAINING_CUTOFF]
    )
    scored = charge_model(spark, sample_dir).toArrow()
    holdout = [
        (v["visit_id"], v["billable_amount"])
        for v in billed
        if v["visit_date"] >= TRAINING_CUTOFF
    ]
    assert_rows(scored, holdout, "visit_id", "billable_amount")
    actual = scored["billable_amount"].to_numpy()
    predicted = scored["expected_amount"].to_numpy()
    assert (predicted > 0).all() and np.isfinite(predicted).all()
    assert np.median(abs(actual - predicted)) <= 0.6 * np.median(abs(actual - median))


def test_charge_model_trains_on_single_example(spark, tmp_path):
    billing = {"currency": "usd", "billable_amount": "80"}
    dissimilar_visit = visit(
        "V2", "P9", LATER, icd_code=None, location="New", **billing
    )
    rows = [visit("V1", **billing), dissimilar_visit]
    assert_rows(
        charge_model(spark, write_input_tables(tmp_path, raw_visits=rows)),
        [("V2", 80.0, 80.0)],
    )


def test_suggested_codes_mostly_match_recorded_codes(spark, sample_dir, visits):
    with_reason = [v for v in visits if v["reason_for_visit"] is not None]
    training = [
        v
        for v in with_reason
        if v["icd_valid_flag"] and v["visit_date"] < TRAINING_CUTOFF
    ]
    scored = diagnosis_code_model(spark, sample_dir).collect()
    assert len(scored) == len(with_reason) - len(training)
    assert {row.suggested_code for row in scored} <= {v["icd_code"] for v in training}
    assert (
        np.mean([r.suggested_code == r.icd_code for r in scored if r.icd_valid_flag])
        >= 0.5
    )


def test_diagnosis_model_uses_full_reason_text_and_ignores_case(spark, tmp_path):
    examples = [("cough", "J1")] * 8 + [("sprain", "S1")] * 6
    reasons = [" SPRAIN\t", "filler " * 5000 + "sprain", "unheard of", " "]
    rows = [
        visit(f"T{i}", reason_for_visit=r, icd_code=c)
        for i, (r, c) in enumerate(examples)
    ]
    rows += [
        visit(f"V{i}", "P1", LATER, reason_for_visit=r) for i, r in enumerate(reasons)
    ]
    input_dir = write_input_tables(
        tmp_path, raw_visits=rows, raw_icd=[("J1",), ("S1",)]
    )
    expected = [("V0", "S1"), ("V1", "S1"), ("V2", "J1"), ("V3", "J1")]
    assert_rows(
        diagnosis_code_model(spark, input_dir), expected, "visit_id", "suggested_code"
    )


def test_models_return_defaults_without_training_data(spark, tmp_path):
    holdout_visit = visit(
        "V1", "P1", LATER, reason_for_visit="x", currency="USD", billable_amount="5"
    )
    input_dir = write_input_tables(tmp_path, raw_visits=[holdout_visit])
    assert missed_visit_model(spark, input_dir).first().probability == 0.5
    assert charge_model(spark, input_dir).first().expected_amount is None
    assert diagnosis_code_model(spark, input_dir).first().suggested_code is None


def test_segments_are_compact_and_converged(spark, sample_dir, tmp_path):
    segmented = patient_segments(spark, sample_dir, str(tmp_path)).toArrow()
    birth_dates = {
        p["patient_id_hash"]: p["date_of_birth"]
        for p in collect_sql_rows(sample_dir, "dim_patient")
    }
    expected = [
        (
            key,
            (date(2026, 1, 5) - birth_dates[key]).days / 1e4,
            np.log1p(p["visits"]),
            np.log1p(p["labs"]),
        )
        for p in collect_sql_rows(sample_dir, "patient_summary")
        for key in [p["patient_id_hash"]]
    ]
    assert_rows(segmented, expected, "patient_id_hash", *FEATURES)

    points = np.column_stack([segmented[name].to_numpy() for name in FEATURES])
    labels = segmented["segment"].to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * total_sum_of_squares
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    profiles = [(n, int((labels == n).sum()), *centroids[n]) for n in range(5)]
    assert_rows(pq.read_table(tmp_path / "models/patient_segments"), profiles)


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_all_segments_are_used_given_enough_distinct_points(spark, tmp_path, different):
    years = [1950] * 300 + list(range(1950, 1950 + different))
    rows = [patient(f"P{i}", born=f"{year}-01-01") for i, year in enumerate(years)]
    segmented_df = patient_segments(
        spark, write_input_tables(tmp_path, raw_patients=rows)
    )
    assert set(collect_sorted_rows(segmented_df, "segment")) == {
        (n,) for n in range(min(different, 5))
    }
    assert (
        len(set(collect_sorted_rows(segmented_df, "age_scaled", "segment")))
        == different
    )


@pytest.mark.parametrize("results", [4, 270])
def test_lab_name_variants_merge_only_if_result_distributions_match(
    spark, tmp_path, results
):
    rng = random.Random(8)

    def make_numeric_labs(name, mean, count):
        return [
            lab("V1", name, f"{rng.gauss(mean, mean / 10):.2f}") for _ in range(count)
        ]

    def make_qualitative_labs(name, count):
        return [
            lab("V1", name, rng.choice(["Positive", "Negative"])) for _ in range(count)
        ]

    rows = make_numeric_labs("Chloride", 100, 400) + make_numeric_labs(
        "Chlorophyll", 3, 600
    )
    rows += make_numeric_labs("Protein, Total", 7, 400) + make_numeric_labs(
        "Vitamin D", 30, 400
    )
    rows += make_qualitative_labs("Flu A", 500) + make_qualitative_labs("Flu B", 400)
    variants = {
        "CHLO.": (100, "CHLORIDE", "shortened"),
        "CHLORYDE": (100, "CHLORIDE", "misspelt"),
        "SERUM CHLORIDE": (100, "CHLORIDE", "extended"),
        "TOTAL PROTEIN": (7, "PROTEIN, TOTAL", "reworded"),
        " CHLORIDE\t": (100, "CHLORIDE", None),
        "VITAMIN K": (0.5, "VITAMIN K", None),
        "CHLORIDE URINE": (20, "CHLORIDE URINE", None),
        "ZINC": (100, "ZINC", None),
    }
    for name, (mean, _, _) in variants.items():
        rows += make_numeric_labs(
            name, mean, results if name in ("CHLORYDE", "TOTAL PROTEIN") else 4
        )

    mapping_df = lab_name_harmonization(
        spark, write_input_tables(tmp_path, raw_labs=rows)
    )

    standard_names = [
        "CHLORIDE",
        "CHLOROPHYLL",
        "PROTEIN, TOTAL",
        "VITAMIN D",
        "FLU A",
        "FLU B",
    ]
    expected = [
        (name, standard, relation) for name, (_, standard, relation) in variants.items()
    ]
    expected += [(name, name, None) for name in standard_names]
    assert_rows(mapping_df, expected, "test_name", "standard_name", "relation")


def test_sample_lab_names_map_to_standard_names(spark, sample_dir):
    mapping = lab_name_harmonization(spark, sample_dir).collect()
    standard_names = {row.test_name for row in mapping if row.results > 100}
    assert len(standard_names) == 37
    assert all(
        row.standard_name == row.test_name
        for row in mapping
        if row.test_name in standard_names
    )
    variants = [row for row in mapping if row.test_name.strip() not in standard_names]
    assert np.mean([row.standard_name in standard_names for row in variants]) >= 0.95
    assert all(row.standard_name[:2] == row.test_name.strip()[:2] for row in variants)


def test_linkage_matches_same_person_across_ids(spark, tmp_path):
    rng = random.Random(9)

    def generate_names(count):
        return [
            "".join(rng.choices("abcdefghiklmnoprstuvz", k=7)) for _ in range(count)
        ]

    first_names = generate_names(400)
    last_names = generate_names(1500)
    people = [
        (
            rng.choice(first_names),
            rng.choice(last_names),
            date(1940, 1, 1) + timedelta(rng.randrange(29_000)),
        )
        for _ in range(2000)
    ]
    # A third of the people are distinct but share a placeholder first name and birth date.
    people += [("baby", last, date(1900, 1, 1)) for last in generate_names(1000)]
    perturbations = [
        lambda first, last, dob: (first.upper(), last, dob),
        lambda first, last, dob: (first[:2] + "x" + first[3:], last, dob),
        lambda first, last, dob: (first, rng.choice(last_names), dob),
        lambda first, last, dob: (
            first,
            last,
            dob + timedelta(rng.choice([1, -30, 365])),
        ),
    ]
    records = {f"P{n}": (n, *person) for n, person in enumerate(people)}
    records |= {f"Q{n}": (n, *perturbations[n % 4](*people[n])) for n in range(400)}
    records_without_id = [
        (n, *perturbations[n % 4](*people[n])) for n in range(400, 480)
    ]
    input_dir = write_input_tables(
        tmp_path,
        raw_patients=[
            (key, *names, str(dob)) for key, (_, *names, dob) in records.items()
        ],
        patient_extracts=[
            (None, first, last, str(dob), None, date.fromordinal(n))
            for n, first, last, dob in records_without_id
        ],
    )

    linked = probabilistic_patient_linkage(spark, input_dir).collect()

    ground_truth = {
        hashlib.sha256(key.encode()).hexdigest(): n for key, (n, *_) in records.items()
    }
    clusters = defaultdict(list)
    for row in linked:
        person = (
            row.extract_date.toordinal()
            if row.extract_date
            else ground_truth[row.patient_id_hash]
        )
        clusters[row.person_id].append(person)
    is_true_match = [
        a == b for cluster in clusters.values() for a, b in combinations(cluster, 2)
    ]
    assert len(linked) == len(records) + len(records_without_id)
    assert np.mean(is_true_match) >= 0.98
    assert sum(is_true_match) >= 0.95 * 480


def test_linkage_merges_rare_identities_but_not_placeholders(spark, tmp_path):
    rng = random.Random(10)

    def generate_name():
        return "".join(rng.choices("abcdefghiklmnoprstuvz", k=7))

    birth_dates = [
        str(date(1940, 1, 1) + timedelta(rng.randrange(29_000))) for _ in range(600)
    ]
    groups = {
        "nine": [("Ysolde", "Quarrie", "1961-03-04", "F")] * 9,
        "fifty": [("Oberon", "Thwaite", "1972-05-06", "M")] * 50,
        "undated": [("John", "Doe", "1900-01-01", "M")] * 12,
        "mixed": [("Trauma", "Alpha", "1999-09-09", sex) for sex in "FM" * 6],
        "others": [
            (generate_name(), generate_name(), dob, "F")
            for dob in birth_dates + ["1900-01-01"] * 40
        ],
    }
    rows = [
        (f"{group}-{n}", *row)
        for group in groups
        for n, row in enumerate(groups[group])
    ]
    group_by_hash = {
        hashlib.sha256(key.encode()).hexdigest(): key.split("-")[0] for key, *_ in rows
    }

    person_ids = defaultdict(set)
    input_dir = write_input_tables(tmp_path, raw_patients=rows)
    for row in probabilistic_patient_linkage(spark, input_dir).collect():
        person_ids[group_by_hash[row.patient_id_hash]].add(row.person_id)
    assert [len(person_ids[group]) for group in groups] == [1, 1, 12, 12, 640]
