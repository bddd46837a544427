"""Materialize and cache shared intermediate results in a way that tolerates executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from chartmill import files
from chartmill.parallel import run_concurrently
from chartmill.session import is_local

_SCRATCH_SPACE_KEY = "spark.chartmill.scratchSpace"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new, unused folder below the one that `spark.checkpoint.dir` names."""
    active_dir = spark.sparkContext.getLocalProperty(_SCRATCH_SPACE_KEY)
    parent_dir = active_dir or f"{_get_scratch_root(spark).rstrip('/')}/chartmill"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch directory for a trial run without one."""
    return output_dir or new_scratch_dir(spark, "run")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a temporary directory that is deleted on exit.

    Scratch tables can be large and can hold unmasked records. A job's result may still read from
    them, so it must be consumed within the block. Jobs in other threads are not affected.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_SPACE_KEY)
    with files.temporary_folder(spark, _get_scratch_root(spark)) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_SPACE_KEY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SPACE_KEY, previous_dir)


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage, lets several branches of a plan share the work, and gives the
    planner the table's actual size. The table is read with `spark`, by default `df`'s session.
    """
    spark = spark or df.sparkSession
    path = new_scratch_dir(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(*frames: DataFrame, on_the_way: Sequence[DataFrame] = ()) -> Iterator[None]:
    """Cache `frames` and their upstream DataFrames (`on_the_way`) for the duration of the block.

    Caches are populated eagerly on entry; otherwise concurrent writes would each compute them.
    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    cached_dfs = [*on_the_way, *frames]
    try:
        for df in cached_dfs:
            df.persist()
        if frames:
            run_concurrently(frames[0].sparkSession, *(df.count for df in frames))
        yield
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    In local mode, fall back to a temporary directory that Spark deletes on shutdown.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{SparkFiles.getRootDirectory()}"
