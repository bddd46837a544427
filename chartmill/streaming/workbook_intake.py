"""Ingest workbooks as they arrive, processing each distinct file exactly once.

Each micro-batch adds one partition, `batch=<id>`, to each table under `workbooks`. A retried batch
overwrites only its own partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill import files
from chartmill.layout import QUARANTINE_KEYS, table_path
from chartmill.parallel import run_concurrently
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import LazyStarSchema
from chartmill.plans.validation import Validation
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.tables import KeyedTable, stored_table, write_table
from chartmill.sources import workbooks
from chartmill.sources.workbooks import IngestionResult, read_workbooks, parse_workbooks
from chartmill.streaming import feeds
from chartmill.streaming.feeds import AVAILABLE_NOW, TriggerConfig
from chartmill.streaming.totals import add_to_totals

APPENDED_TABLES = ("dim_patient", "dim_icd", "fact_visit", "fact_lab", *QUARANTINE_KEYS)


def open_provider_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of valid visit and source file counts per provider, across distinct files."""
    return stored_table(
        spark, f"{output_dir}/workbooks", "provider_totals", ["provider_id"]
    )


def start_workbook_intake(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    loose: bool = False,
) -> StreamingQuery:
    """Start validating each incoming workbook independently, skipping files with duplicate content.

    `landing_dir` receives Parquet files of a `workbooks` table, or raw XLSX files if `loose` is set.
    """
    base_dir = f"{output_dir}/workbooks"

    def reject_empty_files() -> None:
        """Record empty files in a separate `rejected` partition, since they never reach a batch."""
        empty_files = workbooks.list_empty_workbooks(spark, landing_dir).selectExpr(
            "workbook_id",
            "file_name",
            f"'{workbooks.UNREADABLE}' status",
            "string(NULL) entity",
        )
        write_table(empty_files, f"{base_dir}/rejected/batch=-1")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, path: str) -> DataFrame:
            return write_table(df, f"{path}/batch={batch_id}")

        new_files = write_partition(
            _deduplicate_workbooks(batch_df, batch_id, f"{base_dir}/seen"),
            f"{base_dir}/seen",
        )
        ingestion = IngestionResult(
            *parse_workbooks(batch_df.join(new_files, "workbook_id", "left_semi"))
        )
        extracts = ingestion.extracts("workbook_id", "row_no")
        with Validation(
            extracts, settings, scope=["workbook_id"]
        ).cached() as validated:
            tables = LazyStarSchema(validated).tables(APPENDED_TABLES)
            increments = (
                tables["fact_visit"]
                .groupBy("provider_id")
                .agg(
                    F.count("*").alias("total_visits"),
                    F.count_distinct("workbook_id").alias("file_count"),
                )
            )
            totals = open_provider_totals_table(batch_df.sparkSession, output_dir)
            run_concurrently(
                batch_df.sparkSession,
                partial(add_to_totals, totals, increments, batch_id),
                partial(write_partition, ingestion.rejected(), f"{base_dir}/rejected"),
                *(
                    partial(write_partition, df, table_path(base_dir, name))
                    for name, df in tables.items()
                ),
            )
        if loose and pace.every:
            reject_empty_files()

    if loose:
        reject_empty_files()
        reader = feeds.build_file_stream_reader(
            spark, workbooks.BINARY_FILE_SCHEMA, pace
        )
        raw_workbooks = workbooks.read_xlsx_files(reader, landing_dir)
    else:
        raw_workbooks = feeds.read_feed(
            spark, landing_dir, feeds.WORKBOOK_FEED_SCHEMA, pace
        )
    return feeds.start_stream(
        raw_workbooks, process_batch, f"{output_dir}/checkpoints/workbook_intake", pace
    )


def stream_workbook_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the input workbooks in micro-batches and return the running provider totals.

    Each file is validated independently, and byte-identical files are counted once.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    start_query = partial(
        start_workbook_intake, spark, output_dir=output_dir, settings=settings
    )
    if workbooks.has_xlsx_files(spark, input_dir):
        start_query(
            input_dir, pace=feeds.get_catch_up_trigger(spark, [input_dir]), loose=True
        ).awaitTermination()
    else:
        sources = {"workbooks": read_workbooks(spark, input_dir)}
        feeds.run_until_caught_up(
            start_query, sources, feeds.received_date(), input_dir, output_dir
        )
    if not open_provider_totals_table(spark, output_dir).exists():
        return spark.createDataFrame(
            [], "provider_id string, total_visits long, file_count long"
        )
    return open_provider_totals_table(spark, output_dir).read().drop("last_batch")


def _deduplicate_workbooks(
    batch_df: DataFrame, batch_id: int, seen_dir: str
) -> DataFrame:
    """Return each content `digest` not seen in an earlier batch, with its lowest `workbook_id`."""
    digest = F.sha2("file_bytes", 256).alias("digest")
    distinct_files = batch_df.groupBy(digest).agg(
        F.min("workbook_id").alias("workbook_id")
    )
    if not files.exists(batch_df.sparkSession, seen_dir):
        return distinct_files
    seen = batch_df.sparkSession.read.schema("digest string, batch bigint").parquet(
        seen_dir
    )
    return distinct_files.join(
        seen.filter(F.col("batch") < batch_id), "digest", "left_anti"
    )
