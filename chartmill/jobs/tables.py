"""Standalone jobs for each stage of the batch run, for rebuilding or inspecting one table.

Jobs that write a table overwrite it in `output_dir` (by default a new scratch directory) and
return the written table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.layout import LABS, PATIENTS, VISITS
from chartmill.operators.columns import missing_to_null
from chartmill.parallel import run_concurrently
from chartmill.plans import cleaning
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import store_tables
from chartmill.plans.validation import Validation, validate
from chartmill.scratch import resolve_output_dir
from chartmill.sources.extracts import read_entity, read_extracts


def normalize_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lab extract with common spreadsheet missing-value markers replaced by null.

    Only exact matches are replaced, so `Na` (sodium) and a whitespace-padded `NA` are preserved.
    """
    return missing_to_null(read_entity(spark, input_dir, LABS))


def clean_patients(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all patient rows with standardised names and a parsed date of birth.

    Names are trimmed and title-cased. A birth date that matches no accepted format becomes null
    and then fails the first validation rule.
    """
    patients = cleaning.standardize_patients(
        read_entity(spark, input_dir, PATIENTS), settings
    )
    return patients.withColumn("date_of_birth", F.to_date("date_of_birth"))


def clean_visits(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all visit rows with a typed date and amount and a normalised diagnosis code.

    Unparseable dates and amounts become null. The raw `icd_code` is kept alongside `normal_code`.
    """
    return cleaning.standardize_visits(read_entity(spark, input_dir, VISITS), settings)


def clean_labs(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all lab rows with upper-cased test names, as used by the lab validation rules."""
    return cleaning.standardize_labs(read_entity(spark, input_dir, LABS), settings)


def validation_summary(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the checked and failed row counts for each of the ten rules, including zeros.

    Each rule checks only rows that passed all earlier ERROR rules, so no rejected row is counted
    twice.
    """
    return validate(spark, input_dir, settings).by_keys().summary()


def validation_summary_compat(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each rule's violation count in legacy and default mode, to reconcile a migration."""
    extracts = read_extracts(spark, input_dir)
    validations = (
        Validation(extracts, replace(settings, compat=compat))
        for compat in (True, False)
    )
    results = run_concurrently(
        spark, *(validation.by_keys for validation in validations)
    )
    legacy, current = (validation.summary() for validation in results)
    return legacy.drop("rows_checked").join(
        current.selectExpr("rule_no", "violations AS default_violations"), "rule_no"
    )


def patients_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quarantine patients with missing fields, a duplicate ID or a birth date after the run time.

    Rows are left unmasked so that they can be corrected, and record the first rule they failed.
    """
    return _rebuild_table("patients_quarantine", spark, input_dir, output_dir, settings)


def visits_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quarantine visits with missing fields, a duplicate ID, a date before birth or an ICD warning.

    A WARN row is a copy of a visit that remains in `fact_visit`. `date_of_birth` is populated only
    where the visit precedes it.
    """
    return _rebuild_table("visits_quarantine", spark, input_dir, output_dir, settings)


def labs_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quarantine lab rows with missing fields, a duplicate test for a visit or no valid visit.

    Test names are compared case-insensitively. A visit with only an ICD warning is valid.
    """
    return _rebuild_table("labs_quarantine", spark, input_dir, output_dir, settings)


def dim_patient(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the patient dimension, with masked names, hashed IDs and validity columns."""
    return _rebuild_table("dim_patient", spark, input_dir, output_dir, settings)


def dim_provider(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the provider dimension: all providers with at least one valid visit."""
    return _rebuild_table("dim_provider", spark, input_dir, output_dir, settings)


def dim_icd(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the diagnosis dimension: the full ICD code list, with normalised codes."""
    return _rebuild_table("dim_icd", spark, input_dir, output_dir, settings)


def fact_visit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the valid visits, each with a code validity flag and the hashed patient key.

    Visits of unknown or quarantined patients are kept with a null hash so that counts are complete.
    """
    return _rebuild_table("fact_visit", spark, input_dir, output_dir, settings)


def fact_lab(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the valid lab results, each with the patient key of its visit."""
    return _rebuild_table("fact_lab", spark, input_dir, output_dir, settings)


def provider_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the valid visit counts per provider and return them sorted by provider ID.

    Visits of every status are counted; quarantined visits are excluded.
    """
    stored = _rebuild_table("provider_metrics", spark, input_dir, output_dir, settings)
    return stored.orderBy("provider_id")


def diagnosis_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the valid visit counts per diagnosis code and return them sorted by code.

    Unknown and missing codes are included, so the total matches the row count of `fact_visit`.
    """
    stored = _rebuild_table("diagnosis_metrics", spark, input_dir, output_dir, settings)
    return stored.orderBy("icd_code")


def _rebuild_table(
    name: str,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    settings: RunSettings,
) -> DataFrame:
    validation = validate(spark, input_dir, settings)
    return store_tables(validation, resolve_output_dir(spark, output_dir), [name])[name]
