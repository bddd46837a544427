"""Export a run's tables as XLSX spreadsheets."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.layout import CURATED, QUARANTINE, TABLE_KEYS, get_table_layer
from chartmill.parallel import run_concurrently
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import materialize_star_schema
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.tables import write_table
from chartmill.sinks.workbooks import require_reachable, save_files, to_workbooks


def spreadsheet_export(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the curated and quarantine tables as XLSX files and return each table's row count.

    `spreadsheets/curated` and the unmasked `spreadsheets/quarantine` are each a table of file
    contents, with the files themselves in `_files`. Empty tables are skipped.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    require_reachable(spark, f"{output_dir}/spreadsheets")
    tables = materialize_star_schema(spark, folder, settings).tables(TABLE_KEYS)

    def export_layer(layer: str) -> DataFrame:
        path = f"{output_dir}/spreadsheets/{layer}"
        workbooks = (
            to_workbooks(df, name).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
            if get_table_layer(name) == layer
        )
        stored = write_table(reduce(DataFrame.union, workbooks), path)
        save_files(stored, f"{path}/_files")
        return stored.withColumn("layer", F.lit(layer))

    curated, quarantine = run_concurrently(
        spark, partial(export_layer, CURATED), partial(export_layer, QUARANTINE)
    )
    by_table = curated.union(quarantine).groupBy("table_name", "layer")
    return by_table.agg(F.sum("row_count").alias("row_count"))
