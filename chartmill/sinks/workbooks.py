"""Export tables as XLSX workbooks for spreadsheet users.

Spark renders each row as sheet XML, and each task zips its partition into as many workbooks as
needed, so a table of any size is exported without a shuffle. The workbooks are first staged as a
table of file contents, which makes writing the files safe to retry after executor loss.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
)

from chartmill import files
from chartmill.operators.columns import quoted
from chartmill.sinks import xlsx

# Serialize the encoder with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

ROWS_PER_WORKBOOK = 100_000

_MAX_SHEET_ROWS = 2**20 - 1
# Maps Spark URI schemes to PyArrow schemes for the file systems that tasks can write to.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def to_workbooks(
    df: DataFrame, sheet_name: str, rows_per_file: int = ROWS_PER_WORKBOOK
) -> DataFrame:
    """Encode `df` as workbooks and return the `file_name`, `row_count` and `file_bytes` of each.

    Each workbook has one sheet, `sheet_name`, with a header row. Empty input yields no workbooks.
    """
    if not 0 < rows_per_file <= _MAX_SHEET_ROWS:
        raise ValueError(f"A sheet holds 1 to {_MAX_SHEET_ROWS} rows below its header.")
    header = df.columns

    def encode_partition(batches):
        xml_rows = (
            xml_row for batch in batches for xml_row in batch.column("line").to_pylist()
        )
        for row_count, content in xlsx.workbooks(
            sheet_name, header, xml_rows, rows_per_file
        ):
            yield pa.record_batch({"row_count": [row_count], "file_bytes": [content]})

    cells = (
        _cell_xml(F.col(quoted(field.name)), field.dataType) for field in df.schema
    )
    xml_df = df.select(_xml_element("<row>", F.concat(*cells), "</row>").alias("line"))
    file_name = F.format_string(
        "%s-%015d.xlsx", F.lit(sheet_name), F.monotonically_increasing_id()
    )
    workbooks_df = xml_df.mapInArrow(
        encode_partition, "row_count bigint, file_bytes binary"
    )
    return workbooks_df.select(file_name.alias("file_name"), "row_count", "file_bytes")


def require_reachable(spark: SparkSession, output_dir: str) -> None:
    """Raise an error unless Python workers and Spark resolve `output_dir` to the same storage."""
    _resolve_pyarrow_uri(spark, output_dir)
    with files.temporary_folder(spark, output_dir) as probe_dir:
        probe_uri = _resolve_pyarrow_uri(spark, probe_dir)

        def check_visibility(batches):
            file_system, path = FileSystem.from_uri(probe_uri)
            for _ in batches:
                is_visible = file_system.get_file_info(path).type == FileType.Directory
                yield pa.record_batch({"seen": [is_visible]})

        probe_df = spark.range(spark.sparkContext.defaultParallelism)
        if (
            probe_df.mapInArrow(check_visibility, "seen boolean")
            .filter("NOT seen")
            .count()
        ):
            raise ValueError(f"{output_dir} is not shared by all executors.")


def save_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's `file_bytes` to `file_name` under `output_dir`, from the executors.

    Each file is written to a temporary path and then renamed, so a failed task never exposes a
    partial file.
    """
    require_reachable(files_df.sparkSession, output_dir)
    output_uri = _resolve_pyarrow_uri(files_df.sparkSession, output_dir)

    def write_partition(batches):
        file_system, path = FileSystem.from_uri(output_uri)
        for batch in batches:
            file_system.create_dir(path)
            for row in batch.to_pylist():
                temp_path = f"{path}/.{uuid.uuid4().hex}.part"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(row["file_bytes"])
                file_system.move(temp_path, f"{path}/{row['file_name']}")
            yield batch.select(["file_name"])

    files_df.select("file_name", "file_bytes").mapInArrow(
        write_partition, "file_name string"
    ).count()


def _resolve_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to the equivalent PyArrow URI."""
    scheme = urlsplit(path).scheme or urlsplit(files.to_uri(spark, path)).scheme
    if scheme not in _SCHEMES:
        raise ValueError(
            f"Files cannot be saved to {scheme}: paths, only to {list(_SCHEMES)}."
        )
    return _SCHEMES[scheme] + files.to_uri(spark, path).removeprefix(scheme)


def _cell_xml(value: Column, data_type: DataType) -> Column:
    """Render `value` as cell XML. Values with no native XLSX type are written as text."""
    text = value.cast("string")
    typed_cell = F.lit(None)
    if isinstance(data_type, BooleanType):
        typed_cell = _xml_element('<c t="b"><v>', value.cast("int"), "</v></c>")
    elif isinstance(data_type, NumericType):
        is_finite = F.abs(value.cast("double")) < float("inf")
        typed_cell = F.when(is_finite, _xml_element("<c><v>", text, "</v></c>"))
    elif isinstance(data_type, DateType | TimestampNTZType):
        elapsed = value.cast("timestamp_ntz") - F.expr(
            "TIMESTAMP_NTZ '1899-12-30 00:00:00'"
        )
        days = elapsed.cast("decimal(20, 6)").cast("double") / 86400
        # Excel serial dates are off by one before March 1900 and unsupported before 1900.
        typed_cell = F.when(
            days >= 61, _xml_element(f'<c s="{xlsx.DATE_STYLE}"><v>', days, "</v></c>")
        )
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(
        typed_cell, _xml_element(xlsx.TEXT_OPEN, text, xlsx.TEXT_CLOSE), F.lit("<c/>")
    )


def _xml_element(open_tag: str, content: Column, close_tag: str) -> Column:
    return F.concat(F.lit(open_tag), content.cast("string"), F.lit(close_tag))
