"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from chartmill.analytics.labs import RANGE_PERCENTILES, approx_lab_quantiles
from chartmill.analytics.visits import approx_distinct_patients
from chartmill.functions.text import MISSING_TOKENS
from chartmill.quality import profiling
from chartmill.quality.profiling import KEY_COLUMNS, frequent_keys
from tests.comparison import assert_rows, run_sql, collect_sql_rows


def test_approx_distinct_patients_within_tolerance_at_every_grouping_level(
    spark, sample_dir, tmp_path
):
    patients_by_group = defaultdict(list)
    for row in collect_sql_rows(sample_dir, "fact_visit"):
        if patient_hash := row["patient_id_hash"]:
            location = row["location"]
            year = row["visit_date"].year
            patients_by_group["location_year", location, year].append(patient_hash)
            patients_by_group["location", location, None].append(patient_hash)
            patients_by_group["year", None, year].append(patient_hash)
            patients_by_group["all", None, None].append(patient_hash)

    estimates = approx_distinct_patients(spark, sample_dir, str(tmp_path)).collect()

    assert Counter(row[:3] for row in estimates) == dict.fromkeys(patients_by_group, 1)
    for row in estimates:
        exact_count = len(set(patients_by_group[row[:3]]))
        assert row.visits == len(patients_by_group[row[:3]])
        assert abs(row.approx_patients - exact_count) <= max(2, 0.05 * exact_count)
    sketches_df = spark.read.parquet(f"{tmp_path}/summaries/patient_sketches")
    assert sketches_df.count() == sum(
        level == "location_year" for level, _, _ in patients_by_group
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample_dir):
    values_by_test = defaultdict(list)
    for row in collect_sql_rows(sample_dir, "fact_lab"):
        if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,15})?", row["test_value"]):
            values_by_test[row["test_name"]].append(float(row["test_value"]))

    estimates = approx_lab_quantiles(spark, sample_dir).collect()

    assert sorted(row.test_name for row in estimates) == sorted(values_by_test)
    for row in estimates:
        sorted_values = sorted(values_by_test[row.test_name])
        assert row.numeric_results == len(sorted_values)
        tolerance = 0.005 * len(sorted_values) + 1
        for name, quantile in RANGE_PERCENTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_frequent_keys_reports_heavy_hitters_and_omits_rare_keys(spark, sample_dir):
    estimates_by_key = {
        row[:3]: row for row in frequent_keys(spark, sample_dir).collect()
    }
    assert estimates_by_key
    for entity, columns in KEY_COLUMNS.items():
        table = run_sql(sample_dir, f"FROM {entity.table}")
        for column in columns:
            values = table[column].drop_null().to_pylist()
            counts = Counter(value for value in values if value not in MISSING_TOKENS)
            total = counts.total()
            for value, count in counts.items():
                if row := estimates_by_key.pop((entity.table, column, value), None):
                    assert count >= 0.005 * total and row.present_rows == total
                    assert abs(row.approx_rows - count) <= 0.005 * total
                else:
                    assert count < 0.01 * total
    assert not estimates_by_key


def test_merges_partition_sketches_in_two_stages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiling, "_SKETCHES_PER_MERGE", 2)
    for entity in KEY_COLUMNS:
        exprs = (
            f"IF(id % 3 = 0, 'hot', string(id)) AS {name}" for name in entity.required
        )
        df = spark.range(0, 90_000, numPartitions=8).selectExpr(*exprs)
        df.write.parquet(f"{tmp_path}/{entity.table}.parquet")

    estimates_df = frequent_keys(spark, str(tmp_path))

    accuracy_df = estimates_df.selectExpr(
        "key_value", "abs(approx_rows - 30000) <= 45", "present_rows"
    )
    assert_rows(accuracy_df, [("hot", True, 90_000)] * 5)
