"""Jobs on the `sheet_rows` table: deliveries whose workbooks a gateway has already unpacked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import infer_common_type
from chartmill.functions.text import normalize_code, null_if_missing, sql_strings
from chartmill.intake.workbooks import run_workbook_batch
from chartmill.jobs.batch import key_or_trial_key
from chartmill.layout import ENTITIES, ICD, ID_COLUMNS
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks.audit import AuditTrail
from chartmill.sinks.tables import write_table
from chartmill.sources import sheets
from chartmill.sources.extracts import read_input
from chartmill.sources.workbooks import IngestionResult

SHEET_KEY = ("delivery_id", "sheet_name")


def list_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each delivery's sheets by entity, ignoring surrounding whitespace in sheet names.

    Returns four rows per delivery, with `found` set to false where the sheet is missing.
    `filled_rows` includes the header.
    """
    _, sheet_metadata = _read_sheets(spark, input_dir)
    entities = sql_strings(entity.name for entity in ENTITIES)
    return (
        sheet_metadata.selectExpr("*", f"explode(array({entities})) AS wanted")
        .groupBy("delivery_id", "wanted")
        .agg(
            F.expr(
                "sort_array(collect_set(IF(entity = wanted, sheet_name, NULL))) AS sheet_names"
            ),
            F.expr("count_if(entity = wanted) > 0 AS found"),
            F.expr("sum(IF(entity = wanted, filled_rows, 0)) AS filled_rows"),
        )
        .withColumnRenamed("wanted", "entity")
    )


def detect_embedded_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag sheets that hold CSV text in a single column, and log them to the audit trail.

    A sheet is flagged when only column A is populated and at least one cell contains a comma. If
    read as ordinary cells, it would appear to be missing all its columns.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    _, sheet_metadata = _read_sheets(spark, input_dir)
    layouts = sheet_metadata.select(*SHEET_KEY, "width", "embedded_csv")
    stored = write_table(layouts, f"{output_dir}/intake/sheet_layouts")
    AuditTrail(spark, output_dir).log_embedded_csv(
        stored.filter("embedded_csv"), "delivery_id"
    )
    return stored


def parse_embedded_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each embedded CSV sheet against its own header, flagging ragged and malformed lines.

    SHORT and LONG lines are padded or truncated to the header's length. A line is BROKEN, and has
    no values, if it or its header has invalid quoting.
    """
    rows, sheet_metadata = _read_sheets(spark, input_dir)
    records = sheets.read_records(
        rows, sheet_metadata.filter("embedded_csv"), SHEET_KEY
    )
    return records.select(*SHEET_KEY, "row_no", "status", "field_values")


def sheet_header_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each required sheet's normalised column names and any duplicate or missing columns.

    Names that differ only in case or surrounding whitespace are duplicates. Duplicate or missing
    columns prevent a delivery from loading; extra columns don't.
    """
    _, sheet_metadata = _read_sheets(spark, input_dir)
    header_checks = sheets.check_headers(sheet_metadata)
    return header_checks.select(
        *SHEET_KEY, "entity", "column_names", "clashing", "absent"
    )


def resolve_code_column(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the delivered ICD code lists, resolving each list's code column by its aliases.

    Lists without a code column are written to `intake/sheets_without_codes` with their column names.
    """
    rows, sheet_metadata = _read_sheets(spark, input_dir, name_contains=ICD.sheet)
    code_lists = sheets.locate_columns(sheets.check_headers(sheet_metadata))
    write_table(
        code_lists.filter("size(absent) > 0").select(*SHEET_KEY, "column_names"),
        f"{resolve_output_dir(spark, output_dir)}/intake/sheets_without_codes",
    )
    records = sheets.read_records(
        rows, code_lists.filter("size(absent) = 0"), SHEET_KEY
    )
    return (
        records.filter("field_values IS NOT NULL")
        .withColumn("entry", sheets.entity_values())
        .select(
            *SHEET_KEY,
            "row_no",
            F.expr("names[positions[0]] AS source_column"),
            normalize_code(F.get("entry", 0)).alias("icd_code"),
            F.get("entry", 1).alias("icd_description"),
        )
    )


def infer_column_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each sheet column, to expose schema drift.

    `present` counts non-missing values. A single non-numeric value makes a column a `string`.
    """
    rows, sheet_metadata = _read_sheets(spark, input_dir)
    # Treat the header as a record without values so that empty columns are still reported.
    cells = (
        sheets.read_records(rows, sheet_metadata, SHEET_KEY, with_header=True)
        .withColumn(
            "field_values", F.expr("IF(row_no = header_row, array(), field_values)")
        )
        .selectExpr(
            *SHEET_KEY, "posexplode(arrays_zip(names, field_values)) AS (at, cell)"
        )
    )
    value = null_if_missing(F.col("cell.field_values"))
    return (
        cells.filter("cell.names IS NOT NULL")
        .groupBy(
            *SHEET_KEY,
            F.expr("at + 1 AS column_no"),
            F.expr("cell.names AS column_name"),
        )
        .agg(
            F.count(value).alias("present"),
            infer_common_type(value).alias("inferred_type"),
        )
    )


def typed_sheet_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every non-missing value, cast to the type inferred for its column in its sheet.

    `value_type` indicates which value column is populated. A single non-numeric value makes the
    whole column a string, and IDs always stay strings to preserve leading zeros.
    """
    rows, sheet_metadata = _read_sheets(spark, input_dir)
    named_values = F.zip_with(
        "names", "field_values", lambda name, text: F.when(name.isNotNull(), text)
    )
    records = sheets.read_records(rows, sheet_metadata, SHEET_KEY).select(
        *SHEET_KEY,
        "row_no",
        "names",
        F.transform(named_values, null_if_missing).alias("texts"),
    )
    records = materialize(records, "records")
    exploded_texts = F.posexplode("texts").alias("at", "text")

    # Join the types as one row per sheet before exploding, to avoid shuffling individual values.
    by_column = records.select(*SHEET_KEY, exploded_texts).groupBy(*SHEET_KEY, "at")
    by_sheet = by_column.agg(infer_common_type(F.col("text")).alias("kind")).groupBy(
        *SHEET_KEY
    )
    column_types = by_sheet.agg(
        F.expr("sort_array(collect_list(struct(at, kind))).kind AS kinds")
    )
    cells = (
        lookup(records, column_types, SHEET_KEY)
        .select("*", exploded_texts)
        .filter("text IS NOT NULL")
    )
    is_id = f"names[at] IN ({sql_strings(ID_COLUMNS)})"
    typed_cells = cells.selectExpr(
        "*", f"IF({is_id}, 'string', kinds[at]) AS value_type"
    )
    value_exprs = (
        f"{dtype}(IF(value_type = '{dtype}', text, NULL)) AS {dtype}_value"
        for dtype in ("bigint", "double", "string")
    )
    position_exprs = ("row_no", "at + 1 AS column_no", "names[at] AS column_name")
    return typed_cells.selectExpr(
        *SHEET_KEY, *position_exprs, "value_type", *value_exprs
    )


def delivery_batch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    key: bytes | None = None,
) -> DataFrame:
    """Load all deliveries into one star schema and return the row count of each written table.

    Deliveries are accepted or rejected like workbooks, and `intake/rejected` lists their ID as
    `workbook_id`. Sheets are unordered, so if several match, the name that sorts last is used.
    """
    key = key_or_trial_key(key, output_dir)
    rows = read_input(spark, input_dir, "sheet_rows").selectExpr(
        "delivery_id AS workbook_id",
        "sheet_name AS sheet_no",
        "sheet_name",
        "row_no",
        "cells",
    )
    manifest = rows.selectExpr(
        "workbook_id", "string(NULL) AS file_name", "string(NULL) AS damage"
    )
    ingestion = IngestionResult(manifest.distinct(), rows)
    output_dir = resolve_output_dir(spark, output_dir)
    return run_workbook_batch(ingestion, output_dir, key, settings).table_sizes()


def _read_sheets(
    spark: SparkSession, input_dir: str, name_contains: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the sheet rows and per-sheet metadata, optionally filtered by sheet name."""
    rows = read_input(spark, input_dir, "sheet_rows").select(
        *SHEET_KEY, "row_no", "cells"
    )
    if name_contains:
        rows = rows.filter(F.col("sheet_name").contains(name_contains))
    return rows, sheets.describe_sheets(rows, SHEET_KEY)
