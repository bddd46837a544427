"""Maintain an SCD Type 2 patient dimension from the periodic extracts in `patient_extracts`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.privacy import hash_id
from chartmill.layout import PATIENTS
from chartmill.operators.joins import lookup_as_of
from chartmill.operators.rules import RuleResults, apply_rules, judged_once
from chartmill.parallel import run_concurrently
from chartmill.plans import validation
from chartmill.plans.cleaning import standardize_patients
from chartmill.plans.settings import DEFAULT_SETTINGS, END_OF_TIME, RunSettings
from chartmill.plans.star import patient_attributes
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.tables import KeyedTable, stored_table
from chartmill.sources.extracts import read_entity

TRACKED_COLUMNS = ("first_name", "last_name", "date_of_birth", "gender")
FIRST_INCREMENT_DATE = date(2025, 7, 1)


def validate_patient_extracts(
    extracts: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> RuleResults:
    """Validate each extract independently, using midnight on its `extract_date` as the run time."""
    rules = validation.patient_rules(
        F.col("extract_date").cast("timestamp_ntz"), ["extract_date"]
    )
    return apply_rules(standardize_patients(extracts, settings), rules)


def build_patient_snapshots(rule_results: RuleResults) -> DataFrame:
    """Convert valid extract rows to pseudonymised snapshots with an `effective_from` date."""
    return rule_results.kept().select(
        *patient_attributes(), F.expr("extract_date AS effective_from")
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions by dropping unchanged snapshots and end-dating the rest.

    A patient has at most one snapshot per extract, which bounds the window partition size.
    """
    patient_window = Window.partitionBy("patient_id_hash").orderBy("effective_from")
    tracked = F.struct(*TRACKED_COLUMNS)
    next_start = F.lead("effective_from").over(patient_window)
    return (
        snapshots.withColumn(
            "_same", tracked.eqNullSafe(F.lag(tracked).over(patient_window))
        )
        .filter("NOT _same")
        .withColumns(
            {
                "effective_to": F.coalesce(next_start, F.lit(END_OF_TIME)),
                "is_current": next_start.isNull(),
            }
        )
        .drop("_same")
    )


def merge_extracts(
    extracts: DataFrame, output_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> KeyedTable:
    """Merge whole extracts into `dim_patient_history`, and quarantine their failing rows.

    Only new versions and the versions that they close are written, and repeating a merge changes
    nothing. Extracts must come in date order: a new one that is older than a merged one is refused.
    """
    spark = extracts.sparkSession
    merge_keys = ["patient_id_hash", "effective_from"]
    history = stored_table(spark, output_dir, "dim_patient_history", merge_keys)
    quarantine = stored_table(
        spark, output_dir, "patient_extracts_quarantine", ["extract_date"]
    )
    merge_log = stored_table(spark, output_dir, "merged_extracts", ["extract_date"])
    extract_dates = extracts.select("extract_date").distinct()
    if merge_log.exists():
        _reject_late_extracts(extract_dates, merge_log.read())
    rule_results = validate_patient_extracts(extracts, settings)
    with judged_once(rule_results):
        run_concurrently(
            spark,
            lambda: history.merge(
                _get_changed_versions(build_patient_snapshots(rule_results), history)
            ),
            lambda: quarantine.merge(validation.quarantined_patients(rule_results)),
        )
    # Log the dates last, so only successfully merged extracts skip the late-arrival check.
    merge_log.merge(extract_dates)
    return history


def patient_history_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    first_increment: date = FIRST_INCREMENT_DATE,
) -> DataFrame:
    """Backfill extracts before `first_increment`, merge the rest, and return the full history.

    A change to a patient's initials, birth date or gender starts a new version and expires the
    previous one. Patients missing from an extract are not expired. The table is published as plain
    Parquet.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    extracts = read_entity(spark, input_dir, PATIENTS, "patient_extracts")
    is_backfill = F.col("extract_date") < F.lit(first_increment)
    merge_extracts(extracts.filter(is_backfill), output_dir, settings)
    history = merge_extracts(extracts.filter(~is_backfill), output_dir, settings)
    history.publish()
    return history.read()


def visit_patient_version(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each valid visit to the patient version in effect on the visit date, if any.

    This supports point-in-time reporting. A visit on the day of a change matches the new version.
    """
    extracts = read_entity(spark, input_dir, PATIENTS, "patient_extracts")
    history = versions(
        build_patient_snapshots(validate_patient_extracts(extracts, settings))
    )
    visits = validation.validate(spark, input_dir, settings).visits.kept()
    return lookup_as_of(
        visits.select(
            "visit_id", "visit_date", hash_id(F.col("patient_id")).alias("patient")
        ),
        history.withColumnRenamed("patient_id_hash", "patient"),
        ["patient"],
        F.to_date("visit_date"),
        "effective_from",
    ).selectExpr(
        "visit_id",
        "visit_date",
        "IF(effective_from IS NULL, NULL, patient) AS patient_id_hash",
        "effective_from",
        "last_name",
        "date_of_birth",
        "gender",
        "is_current",
    )


def extract_change_summary(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the quarantined, new, changed and unchanged (resent) rows in each extract.

    Use this to preview a merge or to detect a faulty extract from its change rate.
    """
    extracts = read_entity(spark, input_dir, PATIENTS, "patient_extracts")
    tracked = F.struct(*TRACKED_COLUMNS)
    previous = F.lag(tracked).over(
        Window.partitionBy("patient_id_hash").orderBy("effective_from")
    )
    change_counts = (
        build_patient_snapshots(validate_patient_extracts(extracts, settings))
        .withColumn("previous", previous)
        .groupBy(F.col("effective_from").alias("extract_date"))
        .agg(
            F.count_if(F.isnull("previous")).alias("new_rows"),
            F.count_if(F.col("previous") != tracked).alias("changed_rows"),
            F.count_if(F.col("previous") == tracked).alias("resent_rows"),
        )
    )
    row_counts = extracts.groupBy("extract_date").agg(F.count("*").alias("row_count"))
    return (
        row_counts.join(change_counts, "extract_date", "left")
        .fillna(0)
        .selectExpr(
            "*", "row_count - new_rows - changed_rows - resent_rows AS quarantined_rows"
        )
    )


def _reject_late_extracts(extract_dates: DataFrame, merged_dates: DataFrame) -> None:
    """Raise if an unmerged extract is older than the latest merged one.

    The history stores only changes, which isn't enough to insert an extract between two others.
    """
    latest_date = merged_dates.select(F.max("extract_date")).scalar()
    if (
        late_extract := extract_dates.filter(F.col("extract_date") < latest_date)
        .subtract(merged_dates)
        .first()
    ):
        raise ValueError(
            f"The extract of {late_extract.extract_date} is older than one that is already merged."
            " Merge all extracts into a new folder instead."
        )


def _get_changed_versions(snapshots: DataFrame, history: KeyedTable) -> DataFrame:
    """Return the versions that `snapshots` create or expire.

    Snapshots dated on or before the start of the current version are skipped as already merged.
    """
    if not history.exists():
        return versions(snapshots)
    current = (
        history.read()
        .filter("is_current")
        .selectExpr(*snapshots.columns, "true AS stored")
    )
    current_start = F.expr(
        "max(IF(stored, effective_from, NULL)) OVER (PARTITION BY patient_id_hash)"
    )
    timeline = (
        current.union(snapshots.withColumn("stored", F.lit(False)))
        .withColumn("since", current_start)
        .filter("stored OR since IS NULL OR effective_from > since")
    )
    return (
        versions(timeline).filter("NOT (stored AND is_current)").drop("stored", "since")
    )
