"""Generic operator tests, checked against brute-force results on random data with a hot key."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartmill.operators import columns
from chartmill.operators.cooccurrence import find_frequent_pairs
from chartmill.operators.graphs import connected_components, find_terminal_nodes
from chartmill.operators.joins import (
    lookup,
    lookup_as_of,
    mark_members,
    split_by_bloom_filter,
)
from chartmill.operators.medians import exact_median
from chartmill.operators.sequences import add_lookback_column
from tests import by_hand
from tests.comparison import assert_rows, collect_sorted_rows


def test_headers_are_stripped_and_lower_cased(spark):
    df = spark.range(1).selectExpr("id", "id").toDF(" Visit_ID\xa0", "A.b")
    assert columns.missing_to_null(columns.normalize_headers(df)).columns == [
        "visit_id",
        "a.b",
    ]
    with pytest.raises(columns.SchemaError, match="clashing columns \\['id'\\]"):
        columns.normalize_headers(df.toDF("ID", "id "))


def test_column_checks_resolve_aliases_and_report_available_columns(spark):
    df = spark.range(1).selectExpr("id AS diagnosis", "id AS icd10")
    assert columns.resolve_column_name(df, ["code", "icd10", "diagnosis"]) == "icd10"
    with pytest.raises(columns.SchemaError, match="it has \\['diagnosis', 'icd10'\\]"):
        columns.require_columns(df, ["diagnosis", "visit_id"])


def test_nan_and_missing_tokens_become_null(spark):
    df = spark.sql("VALUES ('?', double('nan'), 0), ('NA', 1.5D, 1)")
    assert_rows(columns.missing_to_null(df, ["?"]), [(None, None, 0), ("NA", 1.5, 1)])


def test_infer_types_casts_only_fully_numeric_string_columns(spark):
    df = spark.sql(
        """VALUES ('007', '1', '1', '1', string(NULL)), ('008', NULL, '-2.5', ' 2', NULL)
           AS t(id, `whole.number`, part, padded, absent)"""
    )
    typed_df = columns.infer_types(df, keep=["id"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows(typed_df, [("007", 1, 1.0, "1", None), ("008", None, -2.5, " 2", None)])


def test_null_safe_key_matching_is_opt_in(spark):
    df = spark.sql("VALUES ('a'), ('b'), (NULL) AS t(key)")
    lookup_df = spark.sql("VALUES ('a', 1), (NULL, 2) AS t(key, value)")
    assert_rows(lookup(df, lookup_df, ["key"]), [("a", 1), ("b", None), (None, None)])
    assert_rows(
        lookup(df, lookup_df, ["key"], nulls_match=True),
        [("a", 1), ("b", None), (None, 2)],
    )
    marked_df = mark_members(df, lookup_df.union(lookup_df), ["key"], "known")
    assert_rows(marked_df, [("a", True), ("b", False), (None, False)])


@pytest.mark.parametrize(("kind", "most"), [("bigint", 600), ("int", 5000)])
def test_bloom_filter_split_preserves_rows_without_false_negatives(spark, kind, most):
    df = spark.range(5000).selectExpr(
        "id % 2500 AS `a.b`", "nullif(string(id % 4), '0') AS c"
    )
    lookup_df = df.filter("`a.b` % 10 = 0").selectExpr(f"{kind}(`a.b`) AS `a.b`", "c")
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, df.columns)
    assert_rows(candidates_df.union(unmatched_df), collect_sorted_rows(df))
    assert (
        unmatched_df.filter("`a.b` % 10 = 0").isEmpty()
        and candidates_df.count() <= most
    )


def test_as_of_lookup_includes_change_on_effective_date(spark):
    rows = [("a", date(2024, 1, day)) for day in (1, 2, 4, 5)]
    df = spark.createDataFrame(rows, "k string, d date")
    changes = [("a", date(2024, 1, 2), "old"), ("a", date(2024, 1, 5), "new")]
    history_df = spark.createDataFrame(changes, "k string, since date, state string")
    result_df = lookup_as_of(df, history_df, ["k"], F.col("d"), "since").select(
        F.day("d"), "state"
    )
    assert_rows(result_df, [(1, None), (2, "old"), (4, "old"), (5, "new")])


@pytest.mark.parametrize(
    ("depth", "block_size"), [(1, 1), (1, 7), (3, 4), (5, 40), (5, 10_000)]
)
def test_blockwise_lookback_matches_single_window(spark, depth, block_size):
    rng = random.Random(depth)
    keys = ["hot", "hot", "hot", "b", None]
    rows = [(rng.choice(keys), i, rng.randrange(99)) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, at int, value int")

    def collect_recent_values(window):
        return F.collect_list("value").over(window.rowsBetween(-depth, -1))

    block = F.floor(F.col("at") / block_size)
    result_df = add_lookback_column(
        df,
        "recent",
        collect_recent_values,
        keys=["key"],
        order=["at"],
        block=block,
        depth=depth,
    )
    expected_df = df.withColumn(
        "recent", collect_recent_values(Window.partitionBy("key").orderBy("at"))
    )
    assert_rows(result_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("accuracy", [4, 25, 2000])
def test_medians_are_exact_at_any_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        size: [rng.uniform(-5, 5) for _ in range(size)]
        for size in [*range(1, 40), 6000]
    }
    groups |= {
        -size: [float(rng.randrange(4)) for _ in range(size)] for size in range(1, 40)
    }
    groups[None] = [1.0] * 500 + [3.0] * 500
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = spark.createDataFrame(rows, "key int, value double").repartition(5)
    expected = [(key, statistics.median(group)) for key, group in groups.items()]
    assert_rows(exact_median(df, ["key"], "value", "median", accuracy), expected)


def test_finds_terminal_nodes_through_long_path_and_hub(spark):
    path = [(node, node + 1, 2) for node in range(300)]
    spokes = [(node, 150, 1) for node in range(1000, 1200)]
    edges_df = spark.createDataFrame(path + spokes, "node int, target int, length int")
    expected = [(node, 300, 2 * (300 - node)) for node, _, _ in path]
    assert_rows(
        find_terminal_nodes(edges_df),
        expected + [(node, 300, 301) for node, _, _ in spokes],
    )


def test_connected_components_of_shuffled_path_hub_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, spoke) for spoke in range(900, 990)),
        (500, 500),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(140)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows(
        components_df,
        [pair for pair in by_hand.components(edges).items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize(("min_owners", "tile_size"), [(1, 64), (3, 2), (4, 5)])
def test_frequent_pairs_do_not_truncate_large_baskets(spark, min_owners, tile_size):
    rng = random.Random(min_owners)
    baskets = [rng.sample(range(40), size) for size in [40, 35, 30, 22, *[3] * 60, 1]]
    rows = [(owner, item) for owner, basket in enumerate(baskets) for item in basket]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_owners
    ]
    df = spark.createDataFrame(rows, "owner int, item int")
    assert_rows(find_frequent_pairs(df, min_owners, tile_size), expected)
