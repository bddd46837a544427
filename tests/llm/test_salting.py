"""Test that salting spreads heavily duplicated rows across tasks without changing results."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from chartmill.llm.numbering import MAX_EQUAL_ROWS, assign_row_numbers
from chartmill.llm.salting import salt_skewed_rows
from chartmill.llm.substring_dedup import (
    partition_into_shards,
    remove_duplicate_substrings,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns


def test_salting_is_deterministic_and_limited_to_hot_keys(spark):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, NULL, id div 3) AS key")
    salted, weight = salt_skewed_rows(df.repartition(5), F.xxhash64("key"), 100)
    rows = collect_sorted_rows(salted, "id", "key", "_salt")
    assert weight == len(rows) == 9000 and rows == collect_sorted_rows(
        salted, "id", "key", "_salt"
    )
    assert all((salt > 0) == (key is None) for _, key, salt in rows)
    assert max(Counter((key, salt) for _, key, salt in rows).values()) < 150


def test_single_high_weight_row_is_not_salted(spark):
    salted, weight = salt_skewed_rows(spark.range(2), F.col("id"), 10, F.lit(1000))
    assert weight == 2000 and collect_sorted_rows(salted, "_salt") == [(0,), (0,)]


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    num_rows = 9 * MAX_EQUAL_ROWS

    def collect_row_numbers(num_partitions: int) -> list[tuple]:
        df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "0 g", "IF(id % 3 = 0, 0, id) key"
        )
        return collect_sorted_rows(
            assign_row_numbers(df, "g", [F.col("key")], [num_rows]), "number", "key"
        )

    numbered = collect_row_numbers(2)
    assert sorted(number for number, _ in numbered) == list(range(num_rows))
    assert numbered == collect_row_numbers(7)


def test_heavily_duplicated_document_is_spread_across_shards(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 40)) for n in range(1200)] + [
        (None, generate_text(rng, 40))
    ] * 600
    docs = with_conflicting_columns(make_df(spark, rows))
    loads = Counter(collect_sorted_rows(partition_into_shards(docs, 2**14), "shard"))
    assert loads.total() == len(rows) and max(loads.values()) < 150
    expected = [(doc_id, 40 if doc_id is None else 0) for doc_id, _ in rows]
    assert_rows(
        remove_duplicate_substrings(docs, shard_bytes=2**14),
        expected,
        "doc_id",
        "n_removed",
    )
