"""Maintain a masked table of current patients from extracts that may arrive out of order.

Rows are pseudonymized before they reach the state store or any table. The state holds a row count
per patient and extract. `patient_sightings` stores the rows that are valid so far, so a patient can
fall back to an earlier record when a late-arriving duplicate invalidates their latest one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill.layout import PATIENTS
from chartmill.plans.cleaning import standardize_patients
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import patient_attributes
from chartmill.plans.validation import PATIENT_NOT_NULL_COLUMNS
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks.tables import KeyedTable, stored_table
from chartmill.sources.extracts import read_entity
from chartmill.streaming import feeds
from chartmill.streaming.feeds import AVAILABLE_NOW, TriggerConfig


def open_current_patients_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the output table, which holds each patient's latest valid record by extract date."""
    return stored_table(spark, output_dir, "current_patients", ["patient_id_hash"])


def start_patient_upsert(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that upserts incoming extracts into the current patients table."""
    current_table = open_current_patients_table(spark, output_dir)
    key_columns = ["patient_id_hash", "extract_date"]
    history_table = stored_table(spark, output_dir, "patient_sightings", key_columns)
    is_dob_valid = F.expr(
        "date_of_birth <= CAST(extract_date AS timestamp_ntz) AS born"
    )
    raw_patients = feeds.read_feed(spark, landing_dir, feeds.PATIENT_FEED_SCHEMA, pace)
    patient_versions = (
        standardize_patients(raw_patients, settings)
        .dropna(subset=list(PATIENT_NOT_NULL_COLUMNS))
        .select(*patient_attributes(), "extract_date", is_dob_valid)
        .groupBy(*key_columns)
        .agg(
            F.expr("count(*) = 1 AND bool_and(born) AS valid"),
            F.expr(
                "max(struct(first_name, last_name, date_of_birth, gender)) AS attributes"
            ),
        )
        .select("patient_id_hash", "attributes.*", "extract_date", "valid")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates = materialize(batch_df, "patient-tallies", spark)
        history_table.merge(
            updates.filter("valid").drop("valid"), delete=updates.filter("NOT valid")
        )
        history_table.consolidate()
        latest = (
            history_table.read(among=updates.select("patient_id_hash"))
            .groupBy("patient_id_hash")
            .agg(F.expr("max_by(struct(*), extract_date) AS latest"))
        )
        current_table.merge(
            latest.select("latest.*"), delete=updates.filter("NOT valid")
        )
        current_table.consolidate()

    return feeds.start_stream(
        patient_versions,
        process_batch,
        f"{output_dir}/checkpoints/patient_upsert",
        pace,
    )


def stream_patient_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the patient extract feed in micro-batches and return the current patients.

    Each patient has the masked values of their latest valid record, regardless of arrival order.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    feeds.run_until_caught_up(
        partial(start_patient_upsert, spark, output_dir=output_dir, settings=settings),
        {
            "patient_extracts": read_entity(
                spark, input_dir, PATIENTS, "patient_extracts"
            )
        },
        F.unix_date(F.to_date("extract_date")),
        input_dir,
        output_dir,
    )
    return open_current_patients_table(spark, output_dir).read()
