"""Read the extract tables from an input directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill import files
from chartmill.layout import ICD, LABS, PATIENTS, VISITS, Entity, get_column_aliases
from chartmill.operators.columns import resolve_column_name, normalize_headers
from chartmill.session import apply_runtime_settings, scale_up_shuffle_partitions

# Metadata columns added at ingestion. CSV is untyped, so their types are declared here.
_INGESTION_COLUMN_TYPES = {
    "received_at": "timestamp_ntz",
    "correction_id": "bigint",
    "extract_date": "date",
}
_CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
}

# For tables up to this size on disk, a row count is not worth the extra Spark job.
_SMALL_TABLE_BYTES = 4 * 2**20


class Extracts:
    """The four source tables, with normalized headers and raw values.

    Tables are loaded lazily on first access, so a job only requires the tables it reads.
    """

    def __init__(self, load_table: Callable[[Entity], DataFrame]) -> None:
        self.table = cache(load_table)

    @property
    def patients(self) -> DataFrame:
        """The patients table."""
        return self.table(PATIENTS)

    @property
    def visits(self) -> DataFrame:
        """The visits (encounters) table."""
        return self.table(VISITS)

    @property
    def labs(self) -> DataFrame:
        """The lab results table."""
        return self.table(LABS)

    @property
    def icd(self) -> DataFrame:
        """The ICD diagnosis code lookup table."""
        return self.table(ICD)


def read_extracts(spark: SparkSession, input_dir: str) -> Extracts:
    """Return the source tables in `input_dir`. Required columns are validated on first access."""
    return Extracts(partial(read_entity, spark, input_dir))


def read_entity(
    spark: SparkSession, input_dir: str, entity: Entity, table: str | None = None
) -> DataFrame:
    """Read a table of `entity` records, defaulting to the entity's extract table.

    The entity's columns are cast to string so that IDs hash and join consistently across
    sources. Other columns pass through unchanged.
    """
    table = table or entity.table
    df = read_input(spark, input_dir, table, count_values=True)
    for column in entity.required:
        resolve_column_name(df, get_column_aliases(column), table)
    entity_cols = {
        name for column in entity.columns for name in get_column_aliases(column)
    }
    cols_to_cast = [
        name for name, dtype in df.dtypes if name in entity_cols and dtype != "string"
    ]
    if not cols_to_cast:
        return df
    return df.withColumns({name: F.col(name).cast("string") for name in cols_to_cast})


def read_input(
    spark: SparkSession, input_dir: str, table: str, *, count_values: bool = False
) -> DataFrame:
    """Read `<table>.parquet`, falling back to `<table>.csv`. Either may be a file or a directory.

    CSV is read in multiline mode, which is not splittable, so deliver large tables as many files.
    Set `count_values` for tables of short, repetitive values, whose Parquet size is a poor
    estimate of their shuffle size. Spark reads the row count from the Parquet footers.
    """
    apply_runtime_settings(spark)
    path = resolve_input_path(spark, input_dir, table)
    df = spark.read.load(path, **format_options(path))
    size_bytes = files.get_size_bytes(spark, path)
    should_count = (
        count_values and path.endswith(".parquet") and size_bytes > _SMALL_TABLE_BYTES
    )
    scale_up_shuffle_partitions(
        spark, size_bytes, df.count() * len(df.columns) if should_count else 0
    )
    df = normalize_headers(df, table)
    for name, dtype in _INGESTION_COLUMN_TYPES.items():
        if path.endswith(".csv") and name in df.columns:
            df = df.withColumn(name, F.col(name).cast(dtype))
    return df


def resolve_input_path(spark: SparkSession, input_dir: str, table: str) -> str:
    """Return the file or directory path for `table`, preferring Parquet over CSV."""
    parquet_path = f"{input_dir}/{table}.parquet"
    csv_path = f"{input_dir}/{table}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def format_options(path: str) -> dict:
    """Return the batch or streaming reader options for `path`, based on its extension."""
    return _CSV_OPTIONS if path.rstrip("/").endswith(".csv") else {"format": "parquet"}
