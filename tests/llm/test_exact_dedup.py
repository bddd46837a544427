"""Test that streaming deduplication matches full-text comparison, including across restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chartmill.llm import exact_dedup
from chartmill.llm.exact_dedup import DuplicateIndex, find_exact_duplicates
from tests.comparison import assert_rows
from tests.llm.brute_force import copies
from tests.llm.corpora import (
    make_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def make_corpus() -> list[tuple]:
    long_text = generate_text(random.Random(1), 40000)
    texts = [
        "a b",
        "ab",
        "a\tb",
        "a b",
        "A b",
        "😀 ",
        "\n😀",
        long_text,
        f"{long_text} ",
        f"{long_text[:-1]}#",
    ]
    return [*with_edge_case_rows([*texts, *["hot"] * 200]), (None, "a\vb")]


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    source_dir = f"{tmp_path}/docs"
    with_conflicting_columns(make_df(spark, make_corpus())).write.parquet(source_dir)
    index = DuplicateIndex(
        spark, source_dir, f"{tmp_path}/state", lambda text: F.crc32(text) % 2
    )
    query = index.start()
    query.awaitTermination()

    metrics = query.lastProgress["stateOperators"][0]
    assert (
        metrics["numRowsTotal"] == 2 and "rocksdbPutCount" in metrics["customMetrics"]
    )
    assert_rows(index.verdicts(), copies(make_corpus()), *RESULT_COLUMNS)


def test_restarted_stream_does_not_lose_or_duplicate_rows(spark, tmp_path):
    source_dir = f"{tmp_path}/docs"
    state_dir = f"{tmp_path}/state"
    day1 = make_corpus()
    day2 = [(900, "a     b"), (-1, "hot"), (901, "new")]
    make_df(spark, day1).write.parquet(f"{source_dir}/day=1")

    class FailingIndex(DuplicateIndex):
        def _publish(self, updates_df, batch_id):
            super()._publish(updates_df, batch_id)
            raise RuntimeError("stopped before the commit")

    with pytest.raises(StreamingQueryException):
        FailingIndex(spark, source_dir, state_dir).start().awaitTermination()
    make_df(spark, day2).write.parquet(f"{source_dir}/day=2")
    assert_rows(
        find_exact_duplicates(spark, source_dir, state_dir),
        copies(day1 + day2),
        *RESULT_COLUMNS,
    )


def test_resolves_source_path_only_for_unfiltered_parquet_table(spark, tmp_path):
    make_df(spark, [(1, "a"), (2, "b")]).write.parquet(f"{tmp_path}/docs")
    parquet_df = spark.read.parquet(f"{tmp_path}/docs")
    assert exact_dedup._get_parquet_source_path(parquet_df).endswith(f"{tmp_path}/docs")
    assert exact_dedup._get_parquet_source_path(parquet_df.filter("doc_id = 1")) is None
