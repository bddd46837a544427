"""Measure and reduce the disclosure risk left in the curated tables after masking and hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.privacy import contains_word, redact
from chartmill.functions.text import normalize_code, sql_strings, strip
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_star_schema, load_pseudonymized_star_schema
from chartmill.plans.validation import validate

# Sets of quasi-identifiers an attacker might know, as expressions over `dim_patient`.
ATTRIBUTE_SETS = {
    "initials_birth_date": ("first_name", "last_name", "date_of_birth", "gender"),
    "birth_date": ("date_of_birth", "gender"),
    "birth_year": ("year(date_of_birth)", "gender"),
}

# Birth date generalisation levels, finest first, mapped to an expression for the period start.
BIRTH_PRECISIONS = {
    "day": "date_of_birth",
    "month": "trunc(date_of_birth, 'month')",
    "year": "trunc(date_of_birth, 'year')",
    "decade": "make_date(greatest(year(date_of_birth) - year(date_of_birth) % 10, 1), 1, 1)",
}


def identifier_leak_scan(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find valid visits whose free-text reason contains the patient's own name or id.

    Requires the raw extracts. The output contains no patient names, patient ids or free text.
    """
    visits, identifiers = _visits_with_identifiers(spark, input_dir, settings)
    reason = F.lower("reason_for_visit")
    flags = (
        contains_word(reason, term).alias(f"has_{name}")
        for name, term in identifiers.items()
    )
    return visits.select("visit_id", *flags).filter(
        "has_id OR has_first_name OR has_last_name"
    )


def redacted_visit_reasons(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Redact the patient's own id and names from each valid visit's reason for sharing.

    Masks everything `identifier_leak_scan` detects, but not references to other people.
    """
    visits, identifiers = _visits_with_identifiers(spark, input_dir, settings)
    redacted_reason = redact(F.col("reason_for_visit"), list(identifiers.values()))
    return visits.withColumn("shareable", redacted_reason).selectExpr(
        "visit_id",
        "shareable AS reason_for_visit",
        "NOT shareable <=> reason_for_visit AS redacted",
    )


def reidentification_risk(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count patients by equivalence class size for each set of exported quasi-identifiers.

    Patients with a `group_size` of 1 are uniquely identifiable from those attributes alone.
    """
    stack_args = ", ".join(
        f"{sql_strings([name])}, array({', '.join(f'string({expr})' for expr in exprs)})"
        for name, exprs in ATTRIBUTE_SETS.items()
    )
    size_distribution = (
        load_star_schema(spark, folder, settings)
        .dim_patient.selectExpr(
            f"stack({len(ATTRIBUTE_SETS)}, {stack_args}) AS (attribute_set, known)"
        )
        .groupBy("attribute_set", "known")
        .agg(F.count("*").alias("group_size"))
        .groupBy("attribute_set", "group_size")
        .agg(F.count("*").alias("group_count"), F.sum("group_size").alias("patients"))
    )
    total_patients = F.sum("patients").over(Window.partitionBy("attribute_set"))
    return size_distribution.withColumn("share", F.col("patients") / total_patients)


def generalized_birth_dates(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    min_group: int = 5,
) -> DataFrame:
    """Generalise birth dates for k-anonymity on birth date and gender, with k = `min_group`.

    Patients in undersized groups are regrouped by month, then year, then decade, as needed.
    `born_from` is the first day of the period given by `birth_precision`, and `group_size` counts
    the patients released with the same values. Any remaining patients are suppressed: every column
    except `patient_id_hash` is null.
    """
    group_cols = ["date_of_birth", "gender"]
    patients = load_pseudonymized_star_schema(
        spark, folder, settings
    ).dim_patient.select(
        "patient_id_hash", "date_of_birth", normalize_code("gender").alias("gender")
    )
    period_starts = {
        f"_{name}": F.expr(start) for name, start in BIRTH_PRECISIONS.items()
    }
    # One row per birth date and gender, so the days in a period bound each window partition.
    birth_counts = (
        patients.groupBy(*group_cols)
        .count()
        .withColumns(period_starts)
        .repartition("gender", "_decade")
    )
    birth_counts = birth_counts.withColumn("release", F.lit(None))
    for name in BIRTH_PRECISIONS:
        period_window = Window.partitionBy("gender", "_decade", f"_{name}")
        group_size = F.expr("sum(IF(release IS NULL, count, 0))").over(period_window)
        release = F.expr(
            f"struct('{name}' AS birth_precision, _{name} AS born_from, size)"
        )
        birth_counts = birth_counts.withColumn("size", group_size).withColumn(
            "release",
            F.coalesce("release", F.when(F.col("size") >= min_group, release)),
        )
    return lookup(
        patients,
        birth_counts.select(*group_cols, "release"),
        group_cols,
        nulls_match=True,
    ).selectExpr(
        "patient_id_hash",
        "release.birth_precision",
        "release.born_from",
        "IF(release IS NULL, NULL, gender) AS gender",
        "release.size AS group_size",
    )


def _visits_with_identifiers(
    spark: SparkSession, input_dir: str, settings: RunSettings
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the valid visits and expressions for each visit's lowercase patient identifiers."""
    name_cols = (
        F.lower(name).alias(f"_{name}") for name in ("first_name", "last_name")
    )
    return validate(spark, input_dir, settings).visits_inheriting(*name_cols).kept(), {
        "id": F.lower(strip("patient_id")),
        "first_name": F.col("_first_name"),
        "last_name": F.col("_last_name"),
    }
