"""Refresh the encrypted backup of the star schema after its tables have been updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs.batch import key_or_trial_key, run_batch
from chartmill.layout import CURATED, CURATED_KEYS, ENCRYPTED, TABLE_KEYS, VISITS
from chartmill.maintenance import corrections
from chartmill.operators.joins import lookup
from chartmill.parallel import run_concurrently
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import (
    StarSchema,
    has_star_schema,
    write_missing_tables,
    read_star_schema,
)
from chartmill.plans.validation import validate
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.encrypted import EncryptedCopy
from chartmill.sources.extracts import read_entity


def encrypted_star_backup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    key: bytes | None = None,
) -> DataFrame:
    """Apply corrections, refresh the encrypted backup and return the visits restored from it.

    Uses the star schema in `output_dir`, or runs the batch job to build one. Corrections are
    upserted, provider metrics refreshed and quarantined labs reprocessed; the backup is then
    written from the stored tables. Each visit's `lab_count` and `provider_visits` also come from
    the backup, to show that it restores the corrected tables rather than stale ones.
    """
    key = key_or_trial_key(key, output_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    backup = EncryptedCopy(spark, f"{output_dir}/{ENCRYPTED}/{CURATED}", key)
    visit_corrections = read_entity(spark, input_dir, VISITS, "visit_corrections")
    validated = validate(spark, input_dir, settings)
    if has_star_schema(spark, output_dir):
        write_missing_tables(validated, output_dir, *TABLE_KEYS)
    else:
        run_batch(validated.extracts, output_dir, key, settings)

    corrections.upsert_corrections(visit_corrections, validated, output_dir)
    run_concurrently(
        spark,
        lambda: corrections.refresh_provider_metrics(spark, output_dir),
        lambda: corrections.reprocess_labs(spark, output_dir, settings),
    )
    backup.write(read_star_schema(spark, output_dir).tables(CURATED_KEYS))

    restored = StarSchema(backup.read().__getitem__)
    visit_columns = (
        "visit_id",
        "provider_id",
        "visit_date",
        "icd_code",
        "billable_amount",
    )
    visits = restored.fact_visit.select(
        *visit_columns, settings.patient_key, "correction_id"
    )
    visits = restored.with_lab_count(visits)
    totals = restored.table("provider_metrics").withColumnRenamed(
        "total_visits", "provider_visits"
    )
    return lookup(visits, totals, ["provider_id"])
