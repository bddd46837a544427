"""Parquet table writers for full overwrites and upserts by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill import files
from chartmill.layout import TABLE_KEYS, table_path
from chartmill.operators.joins import lookup, split_by_bloom_filter
from chartmill.parallel import run_concurrently
from chartmill.session import apply_runtime_settings

# Always overwrite all partitions and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Directory suffix of a compacted change set, which supersedes all earlier ones.
_COMPACTED_SUFFIX = "-all"

# Up to about this on-disk size, Spark broadcasts the changed keys, so a Bloom filter would not help.
_SMALL_DELTA_BYTES = 2**20


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path`, even if `rows` is empty, and read it back."""
    # Spark's default codec cannot compress hex digits, and hashes make up much of each fact table.
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    writer = rows.write.options(**_WRITE_OPTIONS, compression=codec)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite several tables under `output_dir` concurrently and read them back."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, tables[name], table_path(output_dir, name))
        for name in tables
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


class KeyedTable:
    """A merge-on-read Parquet table whose upsert and delete cost scales with the change size.

    The first `merge` writes a plain Parquet snapshot. Each later merge appends a numbered change
    set under `_changes`, which is visible only once committed, so a failed merge leaves the table
    unchanged. `read` applies the change sets to the snapshot. Plain Parquet readers do not see
    changes until `publish` rewrites the snapshot. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        apply_runtime_settings(spark)
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._changes_dir = f"{path}/_changes"
        parent_dir, _, table_name = path.rstrip("/").rpartition("/")
        self._standby = f"{parent_dir}/_standby/{table_name}"

    def exists(self) -> bool:
        """Return whether a committed snapshot or standby copy exists."""
        return self._is_complete(self.path) or self._is_complete(self._standby)

    def snapshot(self) -> DataFrame:
        """Return the rows as of the last full write, ignoring later change sets."""
        return self.spark.read.parquet(
            self._standby if self._is_half_published() else self.path
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, taking the latest version of each key.

        If `among` is given, it holds some of the key columns and only matching rows are resolved.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if among is None:
                return rows
            return lookup(rows, among, among.columns, "left_semi", nulls_match=True)

        changes_df = self._changes()
        if changes_df is None:
            return filter_by_keys(self.snapshot())
        snapshot_df = filter_by_keys(self.snapshot())
        changes_df = filter_by_keys(changes_df)
        if among is not None or self._has_few_changes():
            return self._current(_union_by_name(snapshot_df, changes_df), changes_df)
        # Join only the rows that may have been superseded, to avoid shuffling the rest.
        candidates_df, unchanged_df = split_by_bloom_filter(
            snapshot_df, changes_df, self.key
        )
        is_latest = F.col("_change") == _number_of(self._change_sets()[0])
        resolved_df = self._current(
            _union_by_name(candidates_df, changes_df.filter(~is_latest)), changes_df
        )
        latest_df = changes_df.filter(is_latest & ~F.col("_deleted")).drop(
            "_change", "_deleted"
        )
        return _union_by_name(_union_by_name(unchanged_df, resolved_df), latest_df)

    def changed(self) -> DataFrame:
        """Return the current rows that were upserted since the snapshot."""
        changes_df = self._changes()
        if changes_df is None:
            return self.snapshot().filter("false")
        return self._current(changes_df, changes_df)

    def versions(self) -> DataFrame:
        """Return every stored version of the keys in the change sets, numbered by `_change`.

        Snapshot rows have version -1. A delete is null in all data columns except the key.
        """
        snapshot_df = self.snapshot().withColumn("_change", F.lit(-1))
        changes_df = self._changes()
        if changes_df is None:
            return snapshot_df.filter("false")
        if not self._has_few_changes():
            snapshot_df, _ = split_by_bloom_filter(snapshot_df, changes_df, self.key)
        matched_df = lookup(
            snapshot_df,
            changes_df.select(*self.key),
            self.key,
            "left_semi",
            nulls_match=True,
        )
        return _union_by_name(matched_df, changes_df.drop("_deleted"))

    def merge(self, rows: DataFrame, delete: DataFrame | None = None) -> None:
        """Atomically delete existing rows whose key is in `rows` or `delete`, and insert `rows`.

        Key matching is null-safe, and a key may have multiple rows.
        """
        if not self.exists():
            write_table(rows, self.path)
            return
        if self._is_half_published():
            self.publish()
        changes_df = rows.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(True).alias("_deleted"))
            changes_df = _union_by_name(changes_df, tombstones_df)
        self._add_change_set(changes_df)

    def consolidate(self, beyond: int = 32) -> None:
        """Compact the change sets into a single new one if there are more than `beyond`.

        This keeps reads fast for a table with frequent merges. No files are deleted, so it is as
        safe as a merge.
        """
        if len(self._change_sets()) > beyond:
            changes_df = self._changes()
            self._add_change_set(
                self._latest(changes_df, changes_df), _COMPACTED_SUFFIX
            )

    def publish(self) -> None:
        """Rewrite the snapshot with the current rows, so plain Parquet readers can see them.

        The rows are first written to a standby copy, which serves reads if the overwrite fails.
        """
        if self._change_sets():
            write_table(write_table(self.read(), self._standby), self.path)
        elif self._is_half_published():
            write_table(self.snapshot(), self.path)

    def compact_to(self, path: str) -> KeyedTable:
        """Write the current rows to `path` as a compacted table, leaving this table unchanged."""
        if files.paths_overlap(self.spark, self.path, path):
            raise ValueError("The compacted table needs a folder of its own.")
        write_table(self.read(), path)
        return KeyedTable(self.spark, path, self.key)

    def _current(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._latest(rows.filter("_deleted IS NOT true"), changes_df).drop(
            "_deleted"
        )

    def _latest(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the rows not superseded by a later change to the same key in `changes_df`."""
        latest_df = changes_df.groupBy(*self.key).agg(F.max("_change").alias("_latest"))
        joined_df = lookup(rows, latest_df, self.key, nulls_match=True)
        return joined_df.filter("_change <=> _latest").drop("_change", "_latest")

    def _changes(self) -> DataFrame | None:
        change_sets = self._change_sets()
        return (
            self.spark.read.parquet(*change_sets, mergeSchema=True)
            if change_sets
            else None
        )

    def _has_few_changes(self) -> bool:
        return files.get_size_bytes(self.spark, self._changes_dir) <= _SMALL_DELTA_BYTES

    def _add_change_set(self, changes_df: DataFrame, suffix: str = "") -> None:
        dir_names = files.list_names(self.spark, self._changes_dir)
        version = _number_of(dir_names[-1]) + 1 if dir_names else 0
        versioned_df = changes_df.withColumn("_change", F.lit(version))
        write_table(versioned_df, f"{self._changes_dir}/{version:08d}{suffix}")

    def _change_sets(self) -> list[str]:
        """Return committed change set paths, from the newest through the last compacted one."""
        if not self._is_complete(self.path):
            return []
        active_paths = []
        for dir_name in reversed(files.list_names(self.spark, self._changes_dir)):
            if self._is_complete(f"{self._changes_dir}/{dir_name}"):
                active_paths.append(f"{self._changes_dir}/{dir_name}")
                if dir_name.endswith(_COMPACTED_SUFFIX):
                    break
        return active_paths

    def _is_half_published(self) -> bool:
        return not self._is_complete(self.path) and self._is_complete(self._standby)

    def _is_complete(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/_SUCCESS")


def stored_table(
    spark: SparkSession,
    output_dir: str,
    table_name: str,
    key: Sequence[str] | None = None,
) -> KeyedTable:
    """Open `table_name` under `output_dir`. `key` is optional for tables written by a batch run."""
    return KeyedTable(
        spark, table_path(output_dir, table_name), key or TABLE_KEYS[table_name]
    )


def _number_of(change_set: str) -> int:
    return int(change_set.rpartition("/")[2].removesuffix(_COMPACTED_SUFFIX))


def _union_by_name(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    return rows.unionByName(other_df, allowMissingColumns=True)
