"""Ingestion jobs for XLSX workbooks. Bad files are reported with a reason and don't block others.

`input_dir` holds either a `workbooks` table of file contents or the XLSX files themselves.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.text import sql_strings
from chartmill.jobs.batch import FinishedRun, key_or_trial_key, run_batch
from chartmill.layout import (
    ENTITIES,
    EXTRA_PREFIX,
    ICD,
    LABS,
    QUARANTINE_KEYS,
    VISITS,
    Entity,
)
from chartmill.operators.columns import quoted
from chartmill.operators.joins import lookup
from chartmill.parallel import run_concurrently
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import LazyStarSchema
from chartmill.plans.validation import STANDARD_RULES, Validation
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks.audit import AuditTrail
from chartmill.sinks.tables import write_table, write_tables
from chartmill.sources.extracts import Extracts
from chartmill.sources.workbooks import (
    IngestionResult,
    entity_table,
    read_workbooks,
    parse_workbooks,
)

# Per entity: the target table for extra columns, and SQL for the record ID and test name.
_EXTRA_COLUMN_TARGETS = {
    VISITS: ("fact_visit", "visit_id", "string(NULL)"),
    LABS: ("fact_lab", "visit_id", "test_name"),
    ICD: ("dim_icd", "icd_code", "string(NULL)"),
}


def workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all non-empty sheet rows as text, and list unreadable files in `intake/unreadable`."""
    manifest, rows = parse_workbooks(read_workbooks(spark, input_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/intake/unreadable"
    unreadable = write_table(manifest.filter("damage IS NOT NULL"), path)
    non_empty_rows = rows.filter("row_no > 0").drop("sheet_no")
    return lookup(non_empty_rows, unreadable, ["workbook_id"], "left_anti")


def workbook_intake_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accept or reject each workbook, reporting the rejection reason and first affected sheet.

    `status` is the first that applies of UNREADABLE, MISSING_SHEET, HEADER_CLASH and
    MISSING_COLUMN, otherwise ACCEPTED.
    """
    return IngestionResult(*parse_workbooks(read_workbooks(spark, input_dir))).decisions


def workbook_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the accepted workbooks into four tables under `staged`, and return all their records.

    Records are not dropped or corrected, and each carries its source file and row for lineage. The
    staging tables also keep any site-specific `extra_columns`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    ingestion = IngestionResult(*parse_workbooks(read_workbooks(spark, input_dir)))
    records, audit_trail = _load_records(ingestion, output_dir)
    _write_staging_tables(records, output_dir)
    audit_trail.log_ingest()
    return records.drop("source_text", "extra_columns")


def workbook_validation_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate each accepted workbook independently and report its counts for the ten rules.

    Quarantined rows include their workbook ID so that they can be returned to the source site.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    ingestion = IngestionResult(*parse_workbooks(read_workbooks(spark, input_dir)))
    extracts = ingestion.extracts("workbook_id", "row_no")
    with Validation(extracts, settings, scope=["workbook_id"]).cached() as validation:
        summary = (
            validation.summary()
            .union(_build_zero_count_summary(ingestion.accepted()))
            .groupBy("workbook_id", "rule_no", "entity", "rule", "severity")
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("rows_checked", "violations")
                )
            )
        )
        stored = write_table(summary, f"{output_dir}/intake/validation_summary")
        write_tables(LazyStarSchema(validation).tables(QUARANTINE_KEYS), output_dir)
    return stored


def run_workbook_batch(
    ingestion: IngestionResult,
    output_dir: str,
    key: bytes,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> FinishedRun:
    """Run the full batch job on the combined records of all accepted files.

    Duplicate keys are detected across files, so a file that was delivered twice is quarantined.
    """
    extracts, audit_trail = run_concurrently(
        ingestion.decisions.sparkSession,
        ingestion.extracts,
        lambda: _report_intake(ingestion, output_dir),
    )
    return run_batch(extracts, output_dir, key, settings, trail=audit_trail)


def workbook_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    key: bytes | None = None,
) -> DataFrame:
    """Load all workbooks into one star schema and return its visits with last name and lab count.

    Rejected files are listed in `intake/rejected`. All other outputs match `emr_batch_run`.
    """
    key = key_or_trial_key(key, output_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    ingestion = IngestionResult(*parse_workbooks(read_workbooks(spark, input_dir)))
    star = run_workbook_batch(ingestion, output_dir, key, settings).star
    visits = star.fact_visit.select(
        "visit_id",
        "provider_id",
        "visit_date",
        "icd_code",
        "icd_valid_flag",
        "billable_amount",
        settings.patient_key,
    )
    last_names = star.dim_patient.select(settings.patient_key, "last_name")
    return star.with_lab_count(lookup(visits, last_names, [settings.patient_key]))


def workbook_extra_columns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    key: bytes | None = None,
) -> DataFrame:
    """Load workbooks into a star schema with their site-specific columns, and return those values.

    Extra columns in the visit, lab and ICD sheets pass through `staged` into `fact_visit`,
    `fact_lab` and `dim_icd` as strings, merged by name. They do not affect validation. Extra
    patient columns are excluded, as are any named after a patient ID, patient name or derived
    column. The rest are not masked, so use this only with trusted sites.
    """
    key = key_or_trial_key(key, output_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    ingestion = IngestionResult(*parse_workbooks(read_workbooks(spark, input_dir)))
    extra_names = ingestion.extra_names()
    records, audit_trail = _load_records(ingestion, output_dir)
    staged = _write_staging_tables(records, output_dir)

    def with_extra_columns(entity: Entity) -> DataFrame:
        extra_columns = {
            EXTRA_PREFIX + name: F.col("extra_columns")[name]
            for name in extra_names[entity.name]
        }
        return (
            staged[entity]
            .withColumns(extra_columns)
            .select(*entity.columns, *map(quoted, extra_columns))
        )

    star = run_batch(
        Extracts(with_extra_columns), output_dir, key, settings, trail=audit_trail
    ).star
    unpivoted_dfs = []
    for entity, (table, record_id, test_name) in _EXTRA_COLUMN_TARGETS.items():
        names = extra_names[entity.name]
        values = F.map_from_arrays(F.lit(names), F.array(*map(quoted, names)))
        cells = F.explode(values.cast("map<string, string>"))
        unpivoted_dfs.append(
            star.table(table).select(F.lit(table), record_id, F.expr(test_name), cells)
        )
    columns = ("table_name", "record_id", "test_name", "column_name", "column_value")
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .toDF(*columns)
        .filter("column_value IS NOT NULL")
    )


def _load_records(
    ingestion: IngestionResult, output_dir: str
) -> tuple[DataFrame, AuditTrail]:
    """Materialise the records and write the intake report concurrently."""
    records, audit_trail = run_concurrently(
        ingestion.decisions.sparkSession,
        lambda: materialize(ingestion.records(), "records"),
        lambda: _report_intake(ingestion, output_dir),
    )
    return records, audit_trail


def _write_staging_tables(
    records: DataFrame, output_dir: str
) -> dict[Entity, DataFrame]:
    """Overwrite the four staging tables and return the written tables by entity."""
    metadata_columns = (
        "workbook_id",
        "row_no",
        "malformed",
        "source_text",
        "extra_columns",
    )
    staging_dir = f"{output_dir}/staged"
    writes = (
        partial(
            write_table,
            entity_table(records, entity, *metadata_columns),
            f"{staging_dir}/{entity.name}",
        )
        for entity in ENTITIES
    )
    return dict(zip(ENTITIES, run_concurrently(records.sparkSession, *writes)))


def _report_intake(ingestion: IngestionResult, output_dir: str) -> AuditTrail:
    """Write the list of rejected files and log embedded CSV sheets to a new audit trail."""
    audit_trail = AuditTrail(ingestion.decisions.sparkSession, output_dir)
    run_concurrently(
        audit_trail.spark,
        lambda: write_table(ingestion.rejected(), f"{output_dir}/intake/rejected"),
        lambda: audit_trail.log_embedded_csv(
            ingestion.sheets.filter("embedded_csv"), "workbook_id"
        ),
    )
    return audit_trail


def _build_zero_count_summary(workbooks: DataFrame) -> DataFrame:
    """Build a zero-count row per workbook and rule, so that empty sheets are still reported."""
    rules = ", ".join(
        f"struct({rule_no}, {sql_strings(rule)}, 0L, 0L)"
        for rule_no, rule in enumerate(STANDARD_RULES, 1)
    )
    return workbooks.selectExpr("workbook_id", f"inline(array({rules}))")
