"""Upsert the visit rows in `visit_corrections` and propagate the changes to downstream tables.

Each step operates on the tables in an output directory, writes only changed rows and is
idempotent. The job entry points first build any required table that is missing.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.layout import LABS, VISITS
from chartmill.operators.columns import quoted
from chartmill.operators.joins import lookup, split_by_bloom_filter
from chartmill.operators.rules import ERROR, apply_rules, judged_once
from chartmill.parallel import run_concurrently
from chartmill.plans import star, validation
from chartmill.plans.cleaning import standardize_visits
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.validation import Validation
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks.tables import KeyedTable, stored_table
from chartmill.sources.extracts import read_entity

RELEASED = "RELEASED"

# Sort key for corrections to the same visit; the highest value takes precedence.
_PRECEDENCE = "struct(received_at, correction_id)"


def upsert_corrections(
    corrections: DataFrame, validated: Validation, output_dir: str
) -> None:
    """Upsert the latest valid correction for each visit into the stored `fact_visit`.

    Corrections are checked against the patients and codes in `validated`, and those that fail go
    to `corrections_quarantine`. A correction overwrites an original row but never a correction
    with higher precedence, so batches can be applied in any order.
    """
    spark = corrections.sparkSession
    fact = stored_table(spark, output_dir, "fact_visit")
    quarantine = stored_table(
        spark, output_dir, "corrections_quarantine", ["correction_id"]
    )
    standard_rules = validation.visit_rules(validated.births(), validated.codes)
    rules = [
        rule for rule in standard_rules if rule.name != validation.DUPLICATE_RECORD
    ]
    results = apply_rules(
        standardize_visits(corrections.distinct(), validated.settings), rules
    )
    with judged_once(results):
        latest_corrections = (
            star.build_visit_fact(results, validated.settings)
            .groupBy("visit_id")
            .agg(F.expr(f"max_by(struct(*), {_PRECEDENCE}) AS winner"))
            .select("winner.*")
        )
        rejected = validation.quarantined_visits(results).filter(
            F.col("severity") == ERROR
        )
        run_concurrently(
            spark,
            lambda: fact.merge(
                _drop_superseded_corrections(latest_corrections, fact.read())
            ),
            lambda: quarantine.merge(rejected),
        )


def reprocess_labs(
    spark: SparkSession, output_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Revalidate quarantined labs against the stored visits, and return each row's `outcome`.

    Lab results are deduplicated first, with the original row count in `source_rows`. Rows that now
    pass are merged into `fact_lab` before being deleted from quarantine, to avoid data loss.
    """
    quarantine = stored_table(spark, output_dir, "labs_quarantine")
    visits = stored_table(spark, output_dir, "fact_visit").read()
    patient_key = settings.patient_key
    retries = materialize(_deduplicate_lab_results(quarantine.read()), "lab-retries")
    visit_lookup, _ = split_by_bloom_filter(
        visits.select("visit_id", patient_key), retries, ["visit_id"]
    )
    results = apply_rules(retries, validation.lab_rules(visit_lookup))
    outcomes = materialize(results.outcomes("outcome", RELEASED), "lab-outcomes")
    passed = F.col("outcome") == RELEASED
    released = outcomes.filter(passed).drop("outcome", "source_rows")
    rejected = (
        outcomes.filter(~passed)
        .drop(patient_key)
        .withColumnRenamed("outcome", "quarantine_rule")
    )
    stored_table(spark, output_dir, "fact_lab").merge(released)
    quarantine.merge(rejected.withColumn("severity", F.lit(ERROR)), delete=released)
    return outcomes.select(
        *LABS.columns,
        "received_at",
        "source_rows",
        "outcome",
        F.when(passed, F.col(patient_key)).alias(patient_key),
    )


def refresh_provider_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Incrementally update `provider_metrics` after corrections, and return per-provider changes.

    Deltas from visits changed since the last full write are applied to that write's totals;
    unchanged visits are not recounted. Only totals that differ from the stored values are merged,
    so a rerun is a no-op.
    """
    metrics = stored_table(spark, output_dir, "provider_metrics")
    versions = stored_table(spark, output_dir, "fact_visit").versions()
    is_original = (
        "correction_id IS NULL" if "correction_id" in versions.columns else "true"
    )
    latest_provider_sql = (
        "(max(struct(_change, provider_id)) FILTER (WHERE {})).provider_id".format
    )
    providers = versions.groupBy("visit_id").agg(
        F.expr(f"{latest_provider_sql('_change < 0')} AS counted"),
        F.expr(f"{latest_provider_sql(is_original)} AS old"),
        F.expr(f"{latest_provider_sql('true')} AS new"),
    )
    deltas = providers.withColumn("moved", F.expr("int(NOT old <=> new)")).selectExpr(
        "stack(3, counted, -1, 0, 0, old, 1, 0, moved, new, 0, moved, 0)"
    )
    baseline = metrics.snapshot().selectExpr(
        "provider_id", "total_visits had", "0 gained", "0 lost"
    )
    provider_changes = materialize(
        baseline.union(deltas)
        .groupBy("provider_id")
        .agg(
            F.expr("sum(had) AS visits_before"),
            F.expr("sum(gained) AS visits_gained"),
            F.expr("sum(lost) AS visits_lost"),
            F.expr("sum(had + gained - lost) AS total_visits"),
        )
        .filter("provider_id IS NOT NULL AND visits_before + visits_gained > 0"),
        "provider-movements",
    )
    totals = provider_changes.filter("total_visits > 0").select(
        "provider_id", "total_visits"
    )
    _sync_table(metrics, totals)
    return provider_changes


def refresh_dependents(
    spark: SparkSession, output_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the tables derived from `fact_visit`, and return changed row counts per table."""
    fact = stored_table(spark, output_dir, "fact_visit")
    patient_key = settings.patient_key

    def update_lab_patient_keys() -> DataFrame:
        labs = stored_table(spark, output_dir, "fact_lab")
        visit_patients = fact.changed().selectExpr(
            "visit_id", f"{patient_key} AS _owner"
        )
        joined = lookup(labs.read(), visit_patients, ["visit_id"], "inner")
        updates = joined.filter(f"NOT {patient_key} <=> _owner").withColumn(
            patient_key, F.col("_owner")
        )
        updates = materialize(updates.drop("_owner"), "moved-labs")
        labs.merge(updates)
        return updates.selectExpr("count(*) AS rows_written", "0L AS rows_removed")

    def refresh_rollup(name: str) -> DataFrame:
        rollup = star.VISIT_ROLLUPS[name](fact.read())
        return _sync_table(
            stored_table(spark, output_dir, name), materialize(rollup, name)
        )

    steps = {"fact_lab": update_lab_patient_keys} | {
        name: partial(refresh_rollup, name) for name in star.VISIT_ROLLUPS
    }
    counts = zip(steps, run_concurrently(spark, *steps.values()))
    table_counts = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in counts
    )
    return reduce(DataFrame.union, table_counts)


def visit_corrections_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert corrections into `fact_visit`, and return the table with each row's `correction_id`.

    The most recently received valid correction for a visit replaces the whole row, or is inserted
    if the visit was quarantined or unknown. Uncorrected rows have a null `correction_id`.
    """
    output_dir = _load_and_apply_corrections(spark, input_dir, output_dir, settings)
    return stored_table(spark, output_dir, "fact_visit").read()


def quarantine_reprocess(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply visit corrections, then reprocess quarantined lab results and release those that pass.

    A result that failed only as a duplicate, or whose visit has been corrected, is RELEASED into
    `fact_lab`. For the others, `outcome` is the rule that they still fail.
    """
    output_dir = _load_and_apply_corrections(
        spark, input_dir, output_dir, settings, "fact_lab", "labs_quarantine"
    )
    return reprocess_labs(spark, output_dir, settings)


def provider_metrics_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply visit corrections, refresh `provider_metrics`, and return per-provider changes.

    A provider with no remaining visits is returned with a total of 0 and deleted from the table.
    """
    output_dir = _load_and_apply_corrections(
        spark, input_dir, output_dir, settings, "provider_metrics"
    )
    return refresh_provider_metrics(spark, output_dir)


def star_corrections_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply visit corrections, then refresh lab patient keys, providers and both metrics tables.

    A correction may change a visit's patient, provider or ICD code. Without this step, downstream
    tables would keep the stale values.
    """
    output_dir = _load_and_apply_corrections(
        spark, input_dir, output_dir, settings, "fact_lab", *star.VISIT_ROLLUPS
    )
    return refresh_dependents(spark, output_dir, settings)


def _load_and_apply_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    settings: RunSettings,
    *tables: str,
) -> str:
    """Ensure `fact_visit` and `tables` exist, upsert corrections and return the output path."""
    output_dir = resolve_output_dir(spark, output_dir)
    corrections = read_entity(spark, input_dir, VISITS, "visit_corrections")
    validated = validation.validate(spark, input_dir, settings)
    star.write_missing_tables(validated, output_dir, *tables)
    upsert_corrections(corrections, validated, output_dir)
    return output_dir


def _sync_table(table: KeyedTable, source: DataFrame) -> DataFrame:
    """Sync `table` to the materialized `source`, and return the upsert and delete counts.

    Only rows that differ are merged.
    """
    existing = table.read()
    upserts = source.subtract(existing.select(*source.columns))
    deletes = existing.select(*table.key).subtract(source.select(*table.key))
    table.merge(upserts, delete=deletes)
    return upserts.select(
        F.count("*").alias("rows_written"),
        deletes.select(F.count("*")).scalar().alias("rows_removed"),
    )


def _drop_superseded_corrections(
    corrections: DataFrame, existing: DataFrame
) -> DataFrame:
    if "correction_id" not in existing.columns:
        return corrections
    applied = existing.filter("correction_id IS NOT NULL").selectExpr(
        "visit_id", f"{_PRECEDENCE} AS applied"
    )
    joined = corrections.join(applied, "visit_id", "left")
    return joined.filter(f"applied IS NULL OR {_PRECEDENCE} > applied").drop("applied")


def _deduplicate_lab_results(quarantined: DataFrame) -> DataFrame:
    """Deduplicate by visit, test and value, taking other columns from the earliest received row."""
    has_source_rows = "source_rows" in quarantined.columns
    weight = F.coalesce("source_rows", F.lit(1)) if has_source_rows else F.lit(1)
    known_columns = (
        *LABS.columns,
        "received_at",
        "source_rows",
        "quarantine_rule",
        "severity",
    )
    extra_columns = [
        quoted(name) for name in quarantined.columns if name not in known_columns
    ]
    return (
        quarantined.groupBy(*LABS.columns)
        .agg(
            F.min(F.struct("received_at", *extra_columns)).alias("earliest"),
            F.sum(weight).alias("source_rows"),
        )
        .select(*LABS.columns, "earliest.*", "source_rows")
    )
