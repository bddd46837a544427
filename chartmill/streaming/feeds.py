"""Shared streaming helpers for reading feeds, starting queries and backfilling from tables.

No stream uses a watermark: duplicates and late rows must be handled however late they arrive.
Nothing is dropped based on age, so per-key state is kept small instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from chartmill import files
from chartmill.layout import LABS, PATIENTS, QUARANTINE, VISITS
from chartmill.operators.columns import normalize_headers
from chartmill.parallel import run_concurrently
from chartmill.scratch import scratch_space
from chartmill.session import apply_runtime_settings
from chartmill.sinks.tables import write_table
from chartmill.sources.extracts import format_options, resolve_input_path


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


VISIT_FEED_SCHEMA = f"{_string_columns_ddl(VISITS.columns)}, received_at timestamp_ntz"
LAB_FEED_SCHEMA = f"{_string_columns_ddl(LABS.columns)}, received_at timestamp_ntz"
PATIENT_FEED_SCHEMA = f"{_string_columns_ddl(PATIENTS.columns)}, extract_date date"
WORKBOOK_FEED_SCHEMA = (
    "workbook_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
)

# Minimum number of micro-batches for a full-table backfill, to limit the work lost on failure.
MIN_BATCHES = 3


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    Attributes:
        every: Processing-time interval, such as "1 minute", at which to poll for new files
            indefinitely. If None, the query processes the available files and stops.
        batch_bytes: Approximate size of each micro-batch when processing a backlog.
    """

    every: str | None = None
    batch_bytes: int = 256 * 2**30


AVAILABLE_NOW = TriggerConfig()


def read_feed(
    spark: SparkSession, landing_dir: str, schema: str, pace: TriggerConfig
) -> DataFrame:
    """Stream the files arriving anywhere under `landing_dir`, conformed to `schema`.

    Files are read as Parquet, or as CSV if the directory name ends in `.csv`. The directory may be
    partitioned. Headers are normalized as for batch extracts, provided a file exists at startup
    to infer the source schema from.
    """
    target_schema = StructType.fromDDL(schema)
    is_partitioned = any("=" in name for name in files.list_names(spark, landing_dir))
    options = format_options(landing_dir) | {"recursiveFileLookup": not is_partitioned}
    try:
        source_schema = spark.read.load(landing_dir, **options).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_schema = target_schema
    df = normalize_headers(
        build_file_stream_reader(spark, source_schema, pace).load(
            landing_dir, **options
        )
    )
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in target_schema.names
    }
    return df.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, pace: TriggerConfig
) -> DataStreamReader:
    """Build a stream reader that processes every file once, regardless of its age."""
    apply_runtime_settings(spark)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", pace.batch_bytes
    )
    # By default, Spark skips files with a timestamp more than a week older than the newest file's.
    return reader.option("maxFileAge", "36500d")


def with_arrival_id(rows: DataFrame) -> DataFrame:
    """Add `arrival`, a numeric ID for the current micro-batch that is stable across retries."""
    return rows.withColumn("arrival", F.unix_millis(F.current_timestamp()))


def start_stream(
    updates: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `updates` to `publish`.

    `publish` must be idempotent. Scratch tables are cleaned up after each micro-batch.
    """

    def publish_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            publish(batch_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = updates.writeStream.outputMode("update").foreachBatch(publish_with_cleanup)
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def run_until_caught_up(
    start: Callable[..., StreamingQuery],
    tables: dict[str, DataFrame],
    arrival_order: Column,
    input_dir: str,
    output_dir: str,
) -> None:
    """Run a stream over the named tables in `input_dir` until all available data is processed.

    The query is started with `start(*landing_dirs, pace=...)`. Later calls process only new data.
    Directories are read in place. A single-file table is copied to a landing directory in chunks,
    ordered by the numeric `arrival_order` expression, and the query stops and resumes between
    chunks.
    """
    spark = next(iter(tables.values())).sparkSession
    landing_dirs = []
    source_dirs = []
    landing_plans = []
    for name, table in tables.items():
        source = resolve_input_path(spark, input_dir, name)
        landing_dir = f"{output_dir}/{QUARANTINE}/landing/{name}"
        if not files.is_folder(spark, source):
            landing_dirs.append(landing_dir)
            landing_plans.append(
                _plan_landing_steps(
                    table,
                    arrival_order,
                    landing_dir,
                    files.get_file_version(spark, source),
                )
            )
        elif files.exists(spark, landing_dir):
            raise ValueError(
                f"{source} was a file when the stream began. Use a new output folder."
            )
        else:
            landing_dirs.append(source)
            source_dirs.append(source)

    trigger_config = get_catch_up_trigger(spark, source_dirs)
    for steps in list(zip_longest(*landing_plans)) or [()]:
        run_concurrently(spark, *filter(None, steps))
        start(*landing_dirs, pace=trigger_config).awaitTermination()


def get_catch_up_trigger(spark: SparkSession, folders: Iterable[str]) -> TriggerConfig:
    """Return a trigger config that splits a backfill of `folders` into several micro-batches."""
    batch_sizes = (
        files.get_size_bytes(spark, folder) // MIN_BATCHES + 1 for folder in folders
    )
    max_batch_bytes = AVAILABLE_NOW.batch_bytes
    return TriggerConfig(
        batch_bytes=min(max(batch_sizes, default=max_batch_bytes), max_batch_bytes)
    )


def received_date() -> Column:
    """Return `received_at` as days since the epoch, for use as a backfill's `arrival_order`."""
    return F.unix_date(F.to_date("received_at"))


def _plan_landing_steps(
    table: DataFrame, arrival_order: Column, landing_dir: str, version: str
) -> list[Callable[[], None]]:
    """Return idempotent steps that write this file version's new rows to `landing_dir`."""
    spark = table.sparkSession

    def write_chunk(chunk_no: int, rows: DataFrame) -> None:
        path = f"{landing_dir}/{version}/delivery-{chunk_no}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            write_table(rows, path)

    previous_dirs = [
        f"{landing_dir}/{name}"
        for name in files.list_names(spark, landing_dir)
        if name != version
    ]
    if previous_dirs:
        landed_df = spark.read.schema(table.schema).parquet(
            *previous_dirs, recursiveFileLookup=True
        )
        if not landed_df.exceptAll(table).isEmpty():
            raise ValueError(
                f"The input no longer holds all rows of {landing_dir}, which the stream has taken."
                " Use a new output folder, or deliver new rows as further files of a folder."
            )
        return [partial(write_chunk, 0, table.exceptAll(landed_df))]

    # Use the exact min/max rather than approximate quantiles so a resumed run gets the same chunks.
    low, high = (
        bound or 0
        for bound in table.select(F.min(arrival_order), F.max(arrival_order)).first()
    )
    boundaries = (low + (high - low) * i / MIN_BATCHES for i in range(1, MIN_BATCHES))
    chunk_index = sum(
        F.when(arrival_order > boundary, 1).otherwise(0) for boundary in boundaries
    )
    return [
        partial(write_chunk, i, table.filter(chunk_index == i))
        for i in range(MIN_BATCHES)
    ]
