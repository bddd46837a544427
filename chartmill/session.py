"""Default Spark configuration for the jobs. Values set by the user take precedence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that only take effect when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A hot key's rows compress well, so its partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Compared against runtime shuffle sizes. Larger inputs use a sort-merge join.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # By default Spark falls back to sort-based aggregation at 128 groups, even for small sketches.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor hosts many state partitions, so avoid per-partition memory and disk reservations.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# AQE uses runtime sizes rather than estimates, so its broadcast threshold can be higher.
ADAPTIVE_BROADCAST_SETTINGS = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "32m"}

# In local mode, a table of a few megabytes should still keep every core busy.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    # Cached data fits in memory locally, and compressing strings would triple the cost of caching.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Streaming state retains every key seen so far, which outgrows an executor's heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

CLUSTER_SETTINGS = {
    # Base broadcast decisions on a table's in-memory size rather than its size on disk.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    **ROCKSDB_STATE_SETTINGS,
}

# Vectored I/O pays off on object stores. On a mounted file system, each reader thread holds an
# off-heap buffer the size of a whole column chunk.
MOUNTED_STORAGE_SETTINGS = {"parquet.hadoop.vectored.io.enabled": "false"}

# On-disk data expands about tenfold in memory, so this limits a task to a few hundred megabytes.
STORED_BYTES_PER_PARTITION = 32 * 2**20
# A repeated value takes almost no space in Parquet, but about ten bytes in a shuffle.
VALUES_PER_PARTITION = 2**22
# Beyond this, tracking shuffle blocks costs more than letting tasks spill.
MAX_SHUFFLE_PARTITIONS = 2**17

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CHARTMILL_INITIAL_PARTITIONS_KEY = "spark.chartmill.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults; `settings` take precedence."""
    builder = SparkSession.builder.appName("chartmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the library's runtime defaults to the session."""
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        env_settings = LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": str(num_cores)}
    else:
        env_settings = CLUSTER_SETTINGS | {
            "spark.sql.shuffle.partitions": str(max(2 * num_cores, 200))
        }
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        env_settings |= ADAPTIVE_BROADCAST_SETTINGS
    if (spark.conf.get("spark.checkpoint.dir", None) or "").startswith("file:"):
        env_settings |= MOUNTED_STORAGE_SETTINGS
    set_defaults(spark, RUNTIME_SETTINGS | env_settings)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each entry in `settings` that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def scale_up_shuffle_partitions(
    spark: SparkSession, size_bytes: int, num_values: int = 0
) -> None:
    """Raise the initial shuffle partition count to suit a table's on-disk size and value count.

    The count never decreases. AQE coalesces the partitions of smaller shuffles.
    """
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) != spark.conf.get(
        _CHARTMILL_INITIAL_PARTITIONS_KEY, None
    ):
        return
    estimate = max(
        size_bytes // STORED_BYTES_PER_PARTITION, num_values // VALUES_PER_PARTITION
    )
    num_partitions = min(estimate, MAX_SHUFFLE_PARTITIONS)
    if num_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
        spark.conf.set(_CHARTMILL_INITIAL_PARTITIONS_KEY, num_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
