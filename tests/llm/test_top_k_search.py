"""Tests that top-k pruning reduces inner product computations without changing the ranking."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chartmill.llm.top_k_search import (
    TopKSearch,
    VectorBatch,
    quantize,
    find_top_k_by_inner_product,
)
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import make_df, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def test_tiled_search_handles_skewed_norms_and_hot_vector(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3000, 4)) * rng.lognormal(3, 0.6, (3000, 1)))
        .astype(int)
        .tolist()
    )
    items = list(enumerate(vectors + [[40, 40, -9, 2]] * 1500))
    queries = items[::45]
    result_df = find_top_k_by_inner_product(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, items),
        5,
        tile_values=300,
    )
    assert_rows(result_df, brute_force.top_k_dot_products(queries, items, 5))


def test_handles_duplicate_items_exceeding_cell_size(spark):
    queries = [(n, [n % 7 - 3, n % 5]) for n in range(40)]
    items = queries + [(99, [3, 1])] * 200
    result_df = find_top_k_by_inner_product(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, items),
        5,
        tile_values=40,
    )
    assert_rows(result_df, brute_force.top_k_dot_products(queries, items, 5))


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    edge_cases = [
        [0, 0],
        [],
        [3],
        [-1, -2],
        [-5, -1, 7],
        None,
        [1, None],
        [2**31 + 1] * 2,
        [2**62, -1],
    ]
    queries = [*enumerate(edge_cases), (None, [1, 1])]
    items = [*queries, queries[3]]
    result_df = find_top_k_by_inner_product(
        make_vectors_df(spark, items), make_vectors_df(spark, items), 20
    )
    assert_rows(result_df, brute_force.top_k_dot_products(queries, items, 20))
    assert find_top_k_by_inner_product(
        make_vectors_df(spark, queries), make_vectors_df(spark, []), 5
    ).isEmpty()
    assert find_top_k_by_inner_product(
        make_vectors_df(spark, []), make_vectors_df(spark, items), 5
    ).isEmpty()


def test_norm_and_coordinate_pruning_each_skip_most_inner_products():
    rng = np.random.default_rng(2)
    skewed_vectors = rng.normal(size=(20000, 32)) * rng.lognormal(4, 1.5, (20000, 1))
    directions = rng.normal(size=(20000, 4))
    equal_norm_vectors = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    for vectors in (
        skewed_vectors.astype(np.int64),
        equal_norm_vectors.astype(np.int64),
    ):
        items = VectorBatch(
            np.arange(len(vectors)), vectors, np.linalg.norm(vectors, axis=1)
        )
        search = TopKSearch(items[:50], np.full(50, -(2**63)), 3)
        search.scan(items[np.argsort(-items.lengths)])

        scores = vectors[:50] @ vectors.T
        np.fill_diagonal(scores, -(2**62))
        assert (
            search.best[1] == np.argsort(-scores, kind="stable")[:, :3].ravel()
        ).all()
        assert search.verified < 0.2 * scores.size


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    row = ([0.5, -0.001, None, math.nan, math.inf, -math.inf],)
    embeddings_df = make_df(spark, [row], embedding=pa.list_(pa.float32()))
    assert embeddings_df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]
