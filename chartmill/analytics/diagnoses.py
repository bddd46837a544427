"""Reports on diagnosis frequency by location and diagnosis co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.analytics.common import PATIENT_HASH_TO_BINARY, build_icd_lookup
from chartmill.operators.cooccurrence import find_frequent_pairs
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_star_schema, load_pseudonymized_star_schema
from chartmill.scratch import materialize


def top_diagnoses_by_location(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    places: int = 5,
) -> DataFrame:
    """Return the top valid ICD codes per location and quarter, with their share of visits.

    Codes are ranked by visit count, with ties broken alphabetically.
    """
    star = load_star_schema(spark, folder, settings)
    counts = (
        star.fact_visit.filter("icd_valid_flag")
        .groupBy(
            "location",
            F.trunc("visit_date", "quarter").alias("visit_quarter"),
            "icd_code",
        )
        .agg(F.count("*").alias("visits"))
    )
    # Each window partition has at most one row per valid code, regardless of visit volume.
    window = Window.partitionBy("location", "visit_quarter")
    top_codes = counts.withColumns(
        {
            "share": F.col("visits") / F.sum("visits").over(window),
            "place": F.row_number().over(window.orderBy(F.desc("visits"), "icd_code")),
        }
    ).filter(F.col("place") <= places)
    return lookup(
        top_codes, build_icd_lookup(star.dim_icd, "icd_description"), ["icd_code"]
    ).select(
        "location",
        "visit_quarter",
        "place",
        "icd_code",
        "icd_description",
        "visits",
        "share",
    )


def diagnosis_pairs(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    min_patients: int = 3,
) -> DataFrame:
    """Find pairs of valid ICD codes that co-occur in at least `min_patients` patients.

    `lift` is the number of patients with both codes, across all their visits, divided by the number
    expected if the codes were independent. Above 1, the pair occurs more often than by chance.
    """
    diagnosed_visits = load_pseudonymized_star_schema(
        spark, folder, settings
    ).fact_visit.filter("icd_valid_flag AND patient_id_hash IS NOT NULL")
    patient_codes = (
        diagnosed_visits.selectExpr(PATIENT_HASH_TO_BINARY, "icd_code")
        .toDF("owner", "item")
        .distinct()
    )
    patient_codes = materialize(patient_codes, "patient-codes")
    patient_count = patient_codes.select(
        F.count_distinct("owner").cast("double")
    ).scalar()
    marginal_product = F.col("owners_a").cast("double") * F.col("owners_b")
    return find_frequent_pairs(patient_codes, min_patients).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("owners_both").alias("patients_both"),
        F.col("owners_a").alias("patients_a"),
        F.col("owners_b").alias("patients_b"),
        (F.col("owners_both") * patient_count / marginal_product).alias("lift"),
    )
