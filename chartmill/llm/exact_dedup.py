"""Exact deduplication of documents arriving in a directory, using a stateful streaming query.

Two texts are duplicates if they are identical after removing ASCII whitespace (space and characters
9 to 13). The longest original text is kept as the canonical document, with ties broken by smallest
`doc_id`, then by file and row.

The query keeps one entry per digest in RocksDB, with no expiry: the document count, and the id and
locator (file and row) of the canonical document. Texts are not stored in the state. When a digest
repeats, the text is fetched by its locator and compared byte for byte, so a hash collision cannot
merge different texts. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartmill import files
from chartmill.llm.frames import materialize_with_cleanup, unwrap_struct, wrap_in_struct
from chartmill.operators.joins import lookup
from chartmill.scratch import materialize, new_scratch_dir
from chartmill.session import (
    ROCKSDB_STATE_SETTINGS,
    apply_runtime_settings,
    overridden,
    get_shuffle_partitions,
)
from chartmill.sinks.tables import KeyedTable, write_table
from chartmill.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    build_file_stream_reader,
    start_stream,
)

_WHITE_SPACE = " \t\n\v\f\r"


def sha256(content: Column) -> Column:
    """Return the SHA-256 of `content` as lowercase hex. This is the default digest."""
    return F.sha2(content, 256)


class DuplicateIndex:
    """A digest index of the documents in `source`, a Parquet file or landing directory.

    State is stored in `state_dir`. A restarted query processes only new files, and a failed batch
    is replayed without double counting. Source files must be immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self.spark = spark
        self.source = source
        self.digest = digest
        self.checkpoint_dir = f"{state_dir}/checkpoint"
        self.entries = KeyedTable(spark, f"{state_dir}/entries", ["digest"])

    def start(self, pace: TriggerConfig = AVAILABLE_NOW) -> StreamingQuery:
        """Start the streaming query that updates the state and upserts the changed entries."""
        reader = build_file_stream_reader(
            self.spark, self.spark.read.parquet(self.source).schema, pace
        )
        stream_df = self._describe(
            reader.parquet(files.to_stream_path(self.spark, self.source))
        )
        state_df = stream_df.groupBy("digest").agg(
            F.min("document").alias("keeper"), F.count("*").alias("arrivals")
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with overridden(self.spark, ROCKSDB_STATE_SETTINGS | shuffle_settings):
            return start_stream(state_df, self._publish, self.checkpoint_dir, pace)

    def verdicts(self) -> DataFrame:
        """Return one row per document once the stream has caught up. See `find_exact_duplicates`."""
        if not self.entries.exists():
            empty_df = self._describe(self.spark.read.parquet(self.source)).filter(
                "false"
            )
            return _build_duplicate_report(
                empty_df.selectExpr("*", "document AS keeper", "1L AS arrivals")
            )
        entries_df = self.entries.read()
        unique_df = entries_df.filter("arrivals = 1").withColumn(
            "document", F.col("keeper")
        )
        verified_df = self._check_bytes(
            materialize(entries_df.filter("arrivals > 1"), "repeated")
        )
        group_keys = ["digest", "other_content"]
        groups_df = verified_df.groupBy(*group_keys).agg(
            F.min("keeper").alias("keeper"), F.count("*").alias("arrivals")
        )
        members_df = lookup(
            verified_df.drop("keeper"), groups_df, group_keys, nulls_match=True
        )
        return _build_duplicate_report(unique_df).union(
            _build_duplicate_report(members_df)
        )

    def _check_bytes(self, repeated_digests_df: DataFrame) -> DataFrame:
        """Compare candidates with their canonical text, setting `other_content` on a collision."""
        docs = self._describe(self.spark.read.parquet(self.source))
        candidates_df = materialize(
            lookup(docs, repeated_digests_df, ["digest"], "inner"), "hits"
        )
        candidates_df = candidates_df.withColumn("locator", F.col("keeper.locator"))
        canonical_df = candidates_df.filter("locator = document.locator").selectExpr(
            "locator", "content AS stored"
        )
        compared_df = lookup(candidates_df, canonical_df, ["locator"]).selectExpr(
            "digest",
            "document",
            "IF(content = stored, keeper, document) AS keeper",
            "nullif(content, stored) AS other_content",
        )
        return materialize(compared_df, "compared")

    def _describe(self, docs: DataFrame) -> DataFrame:
        """Return `content`, its `digest` and a `document` struct that sorts the canonical row first."""
        text = content = F.coalesce(F.col("text").cast("string"), F.lit(""))
        for char in _WHITE_SPACE:
            content = F.replace(content, F.lit(char))
        sort_key = F.struct(
            (-F.length(text)).alias("shortness"),
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            _row_locator(docs).alias("locator"),
        )
        normalized_df = docs.select(
            content.alias("content"), sort_key.alias("document")
        )
        return normalized_df.withColumn("digest", self.digest(F.col("content")))

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        self.entries.merge(updates_df)
        self.entries.consolidate()


def find_exact_duplicates(
    spark: SparkSession, source: str, state_dir: str | None = None
) -> DataFrame:
    """Index all available documents in `source` and report the duplicate status of each.

    The columns are `doc_id`, `keep_id` (the canonical document's id), `group_size`, `kept` (whether
    this row is retained), `digest` (of the text without whitespace) and `locator`. With a
    `state_dir`, later calls index only new files before verifying the digest matches.

    Null, empty and whitespace-only texts are duplicates of each other. Texts are compared in full,
    regardless of length. Exactly one of several identical rows is kept, and null ids sort last when
    breaking ties. Extra columns are ignored, and empty input produces empty output.
    """

    def build_report() -> DataFrame:
        index = DuplicateIndex(
            spark, source, state_dir or new_scratch_dir(spark, "state")
        )
        index.start().awaitTermination()
        return index.verdicts()

    apply_runtime_settings(spark)
    return materialize_with_cleanup(spark, "copies", build_report)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` using `find_exact_duplicates`, preserving all columns.

    The stream needs a file source, so `docs` is first written to a scratch directory unless it is
    a plain scan of a Parquet file or directory.
    """
    spark = docs.sparkSession
    source = _get_parquet_source_path(docs)
    if source is None:
        source = new_scratch_dir(spark, "documents")
        write_table(docs, source)
    duplicates_df = (
        find_exact_duplicates(spark, source).filter("NOT kept").select("locator")
    )
    source_df = spark.read.parquet(source)
    return unwrap_struct(
        lookup(
            wrap_in_struct(source_df, locator=_row_locator(source_df)),
            duplicates_df,
            ["locator"],
            "left_anti",
        )
    )


def _get_parquet_source_path(docs: DataFrame) -> str | None:
    """Return the source path if `docs` is a full, untransformed Parquet scan, otherwise None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    path = plan.relation().location().rootPaths().head().toString()
    source_df = docs.sparkSession.read.parquet(path)
    is_full_scan = source_df.schema == docs.schema and set(
        source_df.inputFiles()
    ) == set(docs.inputFiles())
    return path if is_full_scan else None


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _build_duplicate_report(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "document.doc_id",
        "keeper.doc_id AS keep_id",
        "arrivals AS group_size",
        "document.locator = keeper.locator AS kept",
        "digest",
        "document.locator",
    )
