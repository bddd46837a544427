"""Bulk-load XLSX workbooks.

Python is only used to parse each file into rows of strings. Sheet selection, header validation and
column mapping run as Spark joins and aggregations over those rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from chartmill import files
from chartmill.functions.text import sql_strings
from chartmill.layout import ENTITIES, PATIENTS, RESERVED_NAMES, Entity
from chartmill.operators.columns import SchemaError
from chartmill.scratch import materialize
from chartmill.session import (
    apply_runtime_settings,
    get_shuffle_partitions,
    scale_up_shuffle_partitions,
)
from chartmill.sources import sheets, xlsx
from chartmill.sources.extracts import Extracts, read_input

# Pickle the XLSX parser by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

ACCEPTED = "ACCEPTED"
UNREADABLE = "UNREADABLE"
# Reasons to reject a readable workbook, in priority order. Only the first match is reported.
REJECTION_REASONS = ("MISSING_SHEET", "HEADER_CLASH", "MISSING_COLUMN")

MAX_EXTRA_COLUMNS = 2000

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_XLSX_READ_OPTIONS = {
    "format": "binaryFile",
    "pathGlobFilter": "*.{xlsx,XLSX}",
    "recursiveFileLookup": True,
}
_ROWS_PER_BATCH = 5000
_SHEET_KEY = ("workbook_id", "sheet_no", "sheet_name")
_PARSED_ROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "damage": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def has_xlsx_files(spark: SparkSession, input_dir: str) -> bool:
    """Return True if `input_dir` has no `workbooks` table, so raw XLSX files are the source."""
    return not files.exists(spark, f"{input_dir}/workbooks.parquet")


def read_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `workbooks` table, falling back to the XLSX files under `input_dir`."""
    if not has_xlsx_files(spark, input_dir):
        return read_input(spark, input_dir, "workbooks")
    apply_runtime_settings(spark)
    scale_up_shuffle_partitions(spark, files.get_size_bytes(spark, input_dir))
    return read_xlsx_files(spark.read, input_dir).union(
        list_empty_workbooks(spark, input_dir)
    )


def read_xlsx_files(
    reader: DataFrameReader | DataStreamReader, input_dir: str
) -> DataFrame:
    """Read the non-empty XLSX files under `input_dir`. `workbook_id` is a hash of the path."""
    files_df = reader.load(input_dir, **_XLSX_READ_OPTIONS)
    return _as_workbooks(files_df, "_metadata.file_path", "modificationTime", "content")


def list_empty_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the zero-byte XLSX files, which Spark lists but produces no rows for."""
    files_df = spark.read.load(input_dir, **_XLSX_READ_OPTIONS)
    all_files_read = files_df.count() == len(files_df._jdf.inputFiles())
    empty_files = () if all_files_read else files.find_empty_files(spark, input_dir)
    urls = pa.array(
        [url for url in empty_files if url.endswith((".xlsx", ".XLSX"))], pa.string()
    )
    return _as_workbooks(
        spark.createDataFrame(pa.table({"url": urls})), "url", "now()", "X''"
    )


def _as_workbooks(
    rows: DataFrame, url_sql: str, modified_at_sql: str, content_sql: str
) -> DataFrame:
    path_sql = f"url_decode(replace(parse_url({url_sql}, 'PATH'), '+', '%2B'))"
    return rows.selectExpr(
        f"xxhash64({path_sql}) AS workbook_id",
        f"substring_index({path_sql}, '/', -1) AS file_name",
        f"CAST({modified_at_sql} AS timestamp_ntz) AS received_at",
        f"{content_sql} AS file_bytes",
    )


def parse_workbooks(workbooks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each workbook once and return two DataFrames: the files and their sheet rows.

    For an unreadable file, `damage` holds the exception name. Rows are emitted as they are parsed,
    so an unreadable file may leave partial output, which callers must ignore. Each sheet gets a
    sentinel row 0 with no cells to distinguish empty sheets from missing ones.
    """
    schema = _PARSED_ROW_SCHEMA

    def parse_file(
        workbook_id: int, file_name: str, file_bytes: bytes
    ) -> Iterator[tuple]:
        error_name = None
        try:
            for sheet_no, (sheet_name, sheet_rows) in enumerate(
                xlsx.Workbook(file_bytes).sheets(), 1
            ):
                for row_no, cells in chain([(0, [])], sheet_rows):
                    yield workbook_id, None, None, sheet_no, sheet_name, row_no, cells
        except xlsx.CORRUPT_FILE_ERRORS as error:
            error_name = type(error).__name__
        yield workbook_id, file_name, error_name, None, None, None, None

    def parse_batches(batches):
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in parse_file(**file)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema)

    # Parsing costs far more than shuffling the bytes, so repartition first to balance the load.
    spark = workbooks_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    files_df = workbooks_df.select("workbook_id", "file_name", "file_bytes")
    parsed_df = files_df.repartition(num_partitions, "workbook_id").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )
    materialized_df = materialize(parsed_df, "unpacked")
    return (
        materialized_df.where("sheet_no IS NULL").select(
            "workbook_id", "file_name", "damage"
        ),
        materialized_df.where("sheet_no IS NOT NULL").select(
            *_SHEET_KEY, "row_no", "cells"
        ),
    )


class IngestionResult:
    """Validation results for a set of workbooks, and the records from the accepted ones.

    Attributes:
        decisions: One row per file, with its `status` and the first `entity` to fail that check.
        sheets: Metadata and column positions for the four selected sheets of each accepted file.
    """

    def __init__(self, files_df: DataFrame, rows: DataFrame) -> None:
        """Validate the files and sheet rows returned by `parse_workbooks`."""
        self._rows = rows
        sheets_df = materialize(_select_entity_sheets(self._rows), "sheets")
        self.decisions = _classify_workbooks(files_df, sheets_df)
        self.sheets = sheets_df.join(self.accepted(), "workbook_id", "left_semi")

    def accepted(self) -> DataFrame:
        """Return the validation results for accepted files."""
        return self.decisions.where(F.col("status") == ACCEPTED)

    def rejected(self) -> DataFrame:
        """Return the validation results for rejected files."""
        return self.decisions.where(F.col("status") != ACCEPTED)

    def records(self) -> DataFrame:
        """Return all records before corrections, with `field_values` in entity column order.

        CSV lines flagged as `malformed` keep their raw text in `source_text`. `extra_columns`
        holds the values of any site-specific columns.
        """
        is_malformed = F.col("status") != sheets.OK
        records_df = sheets.read_records(self._rows, self.sheets, _SHEET_KEY)
        return records_df.withColumn("extra_columns", sheets.extra_values()).select(
            "workbook_id",
            "entity",
            "row_no",
            is_malformed.alias("malformed"),
            sheets.entity_values().alias("field_values"),
            F.when(is_malformed, F.get("cells", 0)).alias("source_text"),
            "extra_columns",
        )

    def extra_names(self) -> dict[str, list[str]]:
        """Return the sorted site-specific column names allowed in the star schema, by entity.

        Extra columns from the patient sheet are always excluded. Raises `SchemaError` if there
        are more than `MAX_EXTRA_COLUMNS` in total.
        """
        headers_df = self.sheets.where(F.col("entity") != PATIENTS.name).selectExpr(
            "entity", "positions", "posexplode(names) AS (at, name)"
        )
        unmapped_df = headers_df.where("array_contains(positions, at) IS NOT true")
        extras_df = unmapped_df.where(~F.col("name").isin(*RESERVED_NAMES)).select(
            "entity", "name"
        )
        extra_cols = sorted(extras_df.distinct().limit(MAX_EXTRA_COLUMNS + 1).collect())
        if len(extra_cols) > MAX_EXTRA_COLUMNS:
            raise SchemaError(
                f"The workbooks have over {MAX_EXTRA_COLUMNS} columns of their own."
            )
        return {
            entity.name: [
                name for entity_name, name in extra_cols if entity_name == entity.name
            ]
            for entity in ENTITIES
        }

    def extracts(self, *lineage_cols: str) -> Extracts:
        """Split `records()` into the four source tables, retaining `lineage_cols`."""
        records_df = materialize(
            self.records().select("entity", "field_values", *lineage_cols), "records"
        )
        return Extracts(lambda entity: entity_table(records_df, entity, *lineage_cols))


def entity_table(
    records_df: DataFrame, entity: Entity, *lineage_cols: str
) -> DataFrame:
    """Return one entity's records as `lineage_cols` followed by a named column per field."""
    field_exprs = (
        f"field_values[{index}] AS {name}" for index, name in enumerate(entity.columns)
    )
    return records_df.where(F.col("entity") == entity.name).selectExpr(
        *lineage_cols, *field_exprs
    )


def _select_entity_sheets(rows: DataFrame) -> DataFrame:
    """Select the last matching sheet for each workbook and entity."""
    candidates_df = sheets.check_headers(sheets.describe_sheets(rows, _SHEET_KEY))
    last_sheet_no = F.max("sheet_no").over(Window.partitionBy("workbook_id", "entity"))
    selected_df = (
        candidates_df.withColumn("last", last_sheet_no)
        .where("sheet_no = last")
        .drop("last")
    )
    return sheets.locate_columns(selected_df)


def _classify_workbooks(files_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    checks_df = sheets_df.groupBy("workbook_id").agg(
        F.expr("collect_set(entity) AS found"),
        F.expr("collect_set(IF(size(clashing) > 0, entity, NULL)) AS clashing"),
        F.expr("collect_set(IF(size(absent) > 0, entity, NULL)) AS lacking"),
    )
    entities_sql = f"array({sql_strings(entity.name for entity in ENTITIES)})"
    failed_entity_exprs = (
        f"get(array_except({entities_sql}, coalesce(found, array())), 0)",
        f"get(array_intersect({entities_sql}, clashing), 0)",
        f"get(array_intersect({entities_sql}, lacking), 0)",
    )
    when_clauses = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{reason}'"
        for reason, expr in zip(REJECTION_REASONS, failed_entity_exprs)
    )
    return files_df.join(checks_df, "workbook_id", "left").selectExpr(
        "workbook_id",
        "file_name",
        f"CASE WHEN damage IS NOT NULL THEN '{UNREADABLE}' {when_clauses} ELSE '{ACCEPTED}' END AS status",
        f"IF(damage IS NULL, coalesce({', '.join(failed_entity_exprs)}), NULL) AS entity",
    )
