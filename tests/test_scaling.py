"""Tests for the query plan properties and settings required to run at scale."""

from __future__ import annotations

import random
import re
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chartmill import scratch
from chartmill.catalog import JOBS
from chartmill.layout import VISITS
from chartmill.maintenance.corrections import visit_corrections_upsert
from chartmill.operators import rules
from chartmill.operators.rules import apply_rules, tallied, unique
from chartmill.plans import star
from chartmill.plans.star import load_star_schema
from chartmill.session import (
    apply_runtime_settings,
    get_shuffle_partitions,
    scale_up_shuffle_partitions,
)
from chartmill.sources.extracts import read_entity
from tests.comparison import assert_matches_sql
from tests.folders import patient, visit, write_input_tables


def get_final_plan(df, capsys) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def collect_plan_metrics(df, metric: str) -> list[int]:
    """Execute `df` and return the value of `metric` for each plan node that reports it."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return values


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast off and tiny AQE thresholds to simulate large data."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "shuffle.partitions": "32",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_all_visit_rule_joins_split_skewed_partitions(cramped, tmp_path, capsys):
    def write_raw_table(name, *columns):
        df = cramped.range(0, 30_000, numPartitions=8).selectExpr(*columns)
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    demographic_columns = ("'a' AS first_name", "'b' AS last_name", "'F' AS gender")
    write_raw_table(
        "raw_patients",
        "string(id) AS patient_id",
        "'1980-01-01' AS date_of_birth",
        *demographic_columns,
    )
    write_raw_table(
        "raw_visits",
        "IF(id % 3 = 0, 'copy', string(id)) AS visit_id",
        "IF(id % 3 = 1, '0', string(id)) AS patient_id",
        "IF(id % 3 = 2, '0', string(id)) AS icd_code",
        "sha2(string(id), 256) AS provider_id",
        "'2024-01-01' AS visit_date",
    )
    write_raw_table(
        "raw_labs", "'v' AS visit_id", "'t' AS test_name", "'1' AS test_value"
    )
    write_raw_table("raw_icd", "string(id) AS code")

    plan = get_final_plan(load_star_schema(cramped, str(tmp_path)).fact_visit, capsys)

    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)#", plan)
    assert sorted(skew_join_keys) == ["normal_code", "patient_id", "visit_id"]


def test_small_duplicate_key_set_is_broadcast_after_counting(cramped, capsys):
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = cramped.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    few_dupes, many_dupes = (
        apply_rules(input_df, [unique("TWIN", ["key"])])
        for input_df in (df, df.union(df))
    )
    with tallied(few_dupes, many_dupes):
        for result, is_broadcast in ((few_dupes, True), (many_dupes, False)):
            result.kept().explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert (few_dupes.kept().count(), many_dupes.kept().count()) == (20_000, 0)


def test_report_plan_prunes_unused_columns_and_rules(spark, sample_dir, capsys):
    plan = get_final_plan(
        load_star_schema(spark, sample_dir).table("dim_provider"), capsys
    )
    for pruned in (
        "reason_for_visit",
        "diagnosis_code",
        "initcap",
        "sha2",
        "Window",
        "Python",
    ):
        assert pruned not in plan


@pytest.mark.parametrize(
    "name", ["visit_star_view", "lab_positivity_weekly", "lab_value_change"]
)
def test_lab_report_scans_labs_and_validates_visits_only_once(
    spark, sample_dir, name, capsys
):
    JOBS[name](spark, sample_dir).explain("formatted")
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", capsys.readouterr().out)
    assert [scanned_tables.count(table) for table in ("raw_labs", "raw_visits")] == [
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("name", "validations"),
    [
        ("validation_summary", 1),
        ("orphan_lab_causes", 1),
        ("validation_summary_compat", 2),
        ("independent_rule_report", 2),
    ],
)
def test_validation_scans_each_raw_table_at_most_twice(
    spark, sample_dir, name, validations, capsys, monkeypatch
):
    def explain_and_materialize(df, label):
        df.explain("formatted")
        return scratch.materialize(df, label)

    monkeypatch.setattr(rules, "materialize", explain_and_materialize)
    JOBS[name](spark, sample_dir).explain("formatted")
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", capsys.readouterr().out)
    for table in ("raw_patients", "raw_visits", "raw_labs"):
        assert 1 <= scanned_tables.count(table) <= 2 * validations


def test_labs_are_shuffled_once_with_skew_join_on_visit_id(
    cramped, sample_dir, tmp_path, capsys, monkeypatch
):
    for table in ("raw_patients", "raw_visits", "raw_icd"):
        shutil.copy(f"{sample_dir}/{table}.parquet", tmp_path)
    cramped.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'catch-all', string(id)) AS visit_id",
        "sha2(string(greatest(id, 9)), 256) AS test_name",
        "'1' AS test_value",
    ).write.parquet(f"{tmp_path}/raw_labs.parquet")
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    monkeypatch.setattr(
        star,
        "write_tables",
        lambda tables, _: {"fact_lab": get_final_plan(tables["fact_lab"], capsys)},
    )

    plan = JOBS["fact_lab"](cramped, str(tmp_path))

    assert "SortAggregate" not in plan and re.search(
        r"Join\(skew=true\) \[visit_id#", plan
    )
    assert re.search(r"BroadcastHashJoin \[visit_id#\d+, test_name#", plan)


def test_cube_subtotals_do_not_expand_patient_or_provider_rows(spark, tmp_path):
    patients = [patient(f"P{n}", gender=("F", "M", None)[n % 3]) for n in range(500)]
    visits = [
        visit(
            f"V{n}",
            f"P{n % 503}",
            provider_id=f"PR{n % 7}",
            visit_date=f"{2022 + n % 4}-05-01",
        )
        for n in range(1500)
    ]
    input_dir = write_input_tables(tmp_path, raw_patients=patients, raw_visits=visits)
    cube_df = JOBS["visit_cube"](spark, input_dir)

    assert (
        len(visits)
        <= max(collect_plan_metrics(cube_df, "numOutputRows"))
        <= 2 * len(visits)
    )
    assert_matches_sql(cube_df, input_dir, "visit_cube")


def test_upsert_does_not_shuffle_uncorrected_visits(cramped, tmp_path):
    # Use random, poorly compressible reasons so that a few corrections make a large change set.
    reasons = [random.Random(n).randbytes(4000).hex() for n in range(300)]
    input_dir = write_input_tables(
        tmp_path,
        raw_visits=[visit(f"V{n}") for n in range(5000)],
        visit_corrections=[
            visit(f"V{20 * n}", correction_id=n, reason_for_visit=reason)
            for n, reason in enumerate(reasons)
        ],
    )
    fact_df = visit_corrections_upsert(cramped, input_dir)

    assert max(collect_plan_metrics(fact_df, "shuffleRecordsWritten")) <= len(reasons)
    assert_matches_sql(fact_df, input_dir, "visit_corrections_upsert")


def test_job_runs_without_unused_input_tables(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/raw_patients.parquet", tmp_path)
    assert not JOBS["dim_patient"](spark, str(tmp_path)).isEmpty()


def test_shuffle_partitions_scale_with_input_unless_user_configured(spark):
    session, partition_counts = spark.newSession(), []
    for size_bytes in (2**20, 2**40, 2**30, 100 * 2**40):
        scale_up_shuffle_partitions(session, size_bytes)
        partition_counts.append(get_shuffle_partitions(session))
    assert partition_counts == [8, 32_768, 32_768, 131_072]

    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "50")
    scale_up_shuffle_partitions(session, 2**40)
    assert get_shuffle_partitions(session) == 50


@pytest.mark.parametrize("count", [2_000_000, 4_000_000])
def test_rows_per_partition_are_bounded_for_highly_compressible_visits(
    cramped, tmp_path, count
):
    cramped.conf.set("spark.sql.shuffle.partitions", "2")
    id_columns = [f"string(id) AS {name}" for name in VISITS.columns[:2]]
    constant_columns = [f"'same' AS {name}" for name in VISITS.columns[2:]]
    cramped.range(count).selectExpr(*id_columns, *constant_columns).write.parquet(
        f"{tmp_path}/raw_visits.parquet"
    )

    visits_df = read_entity(cramped, str(tmp_path), VISITS).repartition("patient_id")

    partition_sizes = [
        size for _, size in visits_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count
    assert max(partition_sizes) < 500_000


def test_scratch_space_cleans_up_only_its_own_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    existing_df = scratch.materialize(session.range(3), "earlier")
    with scratch.scratch_space(session):
        assert scratch.materialize(session.range(5), "inner").count() == 5
        assert list(tmp_path.rglob("inner-*"))
    assert not list(tmp_path.rglob("inner-*"))
    assert existing_df.count() == 3


def test_runtime_settings_preserve_user_overrides(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(config_key, "7.0")
    apply_runtime_settings(session)
    assert session.conf.get(config_key) == "7.0"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_cluster_never_falls_back_to_local_scratch_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x/"}, sparkContext=context
    )
    assert scratch.new_scratch_dir(session, "run").startswith(
        "hdfs:///x/chartmill/run-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "run")
