"""Reports on patient history, episodes of care and cohort retention.

All unidentified walk-ins share one patient ID, so visits can be heavily skewed by patient. These
reports therefore aggregate before sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.analytics.common import (
    PATIENT_HASH_TO_BINARY,
    PATIENT_HASH_TO_HEX,
    completed_visits,
)
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_pseudonymized_star_schema
from chartmill.scratch import materialize

EPISODE_GAP_DAYS = 30


def patient_summary(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise visit, diagnosis and lab history per patient, including patients with no visits.

    `diagnoses` counts distinct valid ICD codes, and `main_provider_id` is the provider seen most
    often.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    # Stack each visit into two rows: one keyed by provider and one by ICD code (null if invalid).
    partial_aggregates = (
        star.with_lab_count(star.fact_visit.filter("patient_id_hash IS NOT NULL"))
        .selectExpr(
            PATIENT_HASH_TO_BINARY,
            """stack(2, provider_id, NULL, struct(visit_date, visit_id, icd_code), lab_count,
                        NULL, IF(icd_valid_flag, icd_code, NULL), NULL, NULL)
               AS (provider_id, diagnosis, visit, labs)""",
        )
        .groupBy("patient", "provider_id", "diagnosis")
        .agg(
            F.expr("count(visit) AS visits"),
            F.expr("sum(labs) AS labs"),
            F.expr("min(visit.visit_date) AS first_visit_at"),
            F.expr("max(visit) AS latest"),
        )
    )
    histories = partial_aggregates.groupBy("patient").agg(
        F.expr("sum(visits) AS visits"),
        F.expr("count(provider_id) AS providers"),
        F.expr("count(diagnosis) AS diagnoses"),
        F.expr("sum(labs) AS labs"),
        F.expr("min(first_visit_at) AS first_visit_at"),
        F.expr("max(latest) AS latest"),
        F.expr("min(struct(-visits, provider_id)).provider_id AS main_provider_id"),
    )
    count_cols = ("visits", "providers", "diagnoses", "labs")
    patients = star.dim_patient.selectExpr("patient_id_hash", PATIENT_HASH_TO_BINARY)
    return patients.join(histories, "patient", "left").selectExpr(
        "patient_id_hash",
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
        "first_visit_at",
        "latest.visit_date AS last_visit_at",
        "main_provider_id",
        "latest.icd_code AS last_icd_code",
    )


def patient_cohort_retention(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each quarterly cohort with a completed visit in each later quarter.

    A patient's cohort is the quarter of their first completed visit. Each patient is counted once
    per quarter.
    """
    patient_quarters = (
        completed_visits(
            load_pseudonymized_star_schema(spark, folder, settings).fact_visit
        )
        .selectExpr(PATIENT_HASH_TO_BINARY, "trunc(visit_date, 'quarter') AS quarter")
        .distinct()
    )
    first_quarter = F.min("quarter").over(Window.partitionBy("patient"))
    active_counts = (
        patient_quarters.withColumn("cohort_quarter", first_quarter)
        .groupBy("cohort_quarter", "quarter")
        .agg(F.count("*").alias("active_patients"))
    )
    # Every patient is active in their first quarter, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_quarter"))
    return active_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_quarter",
        """(year(quarter) - year(cohort_quarter)) * 4 + quarter(quarter) - quarter(cohort_quarter)
           AS quarters_later""",
        "active_patients",
        "cohort_size",
        "active_patients / cohort_size AS retention",
    )


def care_episodes(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    gap_days: int = EPISODE_GAP_DAYS,
) -> DataFrame:
    """Sessionise each patient's completed visits into episodes separated by more than `gap_days`.

    Visits are grouped into date buckets too short to contain such a gap, so all visits in a bucket
    belong to the same episode and only one row per patient and bucket needs sorting.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    date_bucket = F.floor(F.unix_date(F.to_date("visit_date")) / (gap_days + 1))
    provider_buckets = (
        star.with_lab_count(completed_visits(star.fact_visit))
        .groupBy(
            F.expr(PATIENT_HASH_TO_BINARY), date_bucket.alias("span"), "provider_id"
        )
        .agg(
            F.expr("min(struct(visit_date, visit_id, icd_code)) AS first"),
            F.expr("max(visit_date) AS ended_at"),
            F.expr("count(*) AS visits"),
            F.expr("sum(lab_count) AS labs"),
        )
    )
    provider_buckets = materialize(provider_buckets, "stints")
    bucket_bounds = provider_buckets.groupBy("patient", "span").agg(
        F.min("first.visit_date").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    window = Window.partitionBy("patient").orderBy("span")
    with_gaps = bucket_bounds.withColumn(
        "gap", F.datediff("started_at", F.lag("ended_at").over(window))
    )
    episode_no = F.count_if(F.col("gap") > gap_days).over(window) + 1
    episode_lookup = with_gaps.select("patient", "span", episode_no.alias("episode_no"))
    return (
        lookup(provider_buckets, episode_lookup, ["patient", "span"], "inner")
        .groupBy("patient", "episode_no")
        .agg(
            F.expr("min(first).visit_date AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(visits) AS visits"),
            F.expr("count(DISTINCT provider_id) AS providers"),
            F.expr("sum(labs) AS labs"),
            F.expr("min(first).icd_code AS first_icd_code"),
        )
        .selectExpr(PATIENT_HASH_TO_HEX, "* EXCEPT (patient)")
    )
