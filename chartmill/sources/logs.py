"""Read text logs as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill import files
from chartmill.operators.joins import lookup
from chartmill.scratch import materialize
from chartmill.session import apply_runtime_settings, scale_up_shuffle_partitions
from chartmill.sources.extracts import read_input


def read_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `audit_lines` table, falling back to the `.log` files under `input_dir`.

    For raw log files, `log_id` is a hash of the file path. Large files are read in multiple splits,
    so lines are numbered within each split and then offset by the line count of preceding splits.
    """
    if files.exists(spark, f"{input_dir}/audit_lines.parquet"):
        return read_input(spark, input_dir, "audit_lines")
    apply_runtime_settings(spark)
    scale_up_shuffle_partitions(spark, files.get_size_bytes(spark, input_dir))
    raw_df = spark.read.text(
        input_dir, pathGlobFilter="*.log", recursiveFileLookup=True
    )
    lines_df = materialize(
        raw_df.selectExpr(
            "xxhash64(_metadata.file_path) AS log_id",
            "_metadata.file_block_start AS part",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        ),
        "log-lines",
    )
    splits_df = lines_df.groupBy("log_id", "part").agg(
        F.min("place").alias("first"), F.count("*").alias("lines")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("log_id").orderBy("part")
    ) - F.col("lines")
    offsets_df = splits_df.select(
        "log_id", "part", (preceding_lines - F.col("first") + 1).alias("shift")
    )
    joined_df = lookup(
        lines_df, materialize(offsets_df, "log-parts"), ["log_id", "part"]
    )
    return joined_df.selectExpr("log_id", "place + shift AS line_no", "line_text")
