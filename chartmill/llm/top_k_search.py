"""Exact top-k maximum inner product search over vectors bucketed by norm.

An inner product is at most the product of the two norms. Once a query has k scores, the lowest
is its score threshold, which gives a local cosine threshold for each bucket of vectors with
similar norms (Teflioudi, Gemulla and Mykytiuk, 2015). If the cosine threshold exceeds 1, the bucket
is skipped. If it is high, the query's largest coordinates prune most candidates. Otherwise
candidates are pruned by norm only. The remaining candidates are scored exactly.

The largest-norm vectors give each query an initial threshold. Spark then shuffles query blocks to
the norm bands that could reach it. Bands are split into cells of bounded size, so neither side is
broadcast and any number of vectors may have the same norm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.llm import arrays
from chartmill.llm.frames import with_arrow_columns, nested_literal
from chartmill.llm.salting import salt_skewed_rows
from chartmill.scratch import materialize
from chartmill.session import apply_runtime_settings

# Number of item vectors per bucket, and of queries per search batch.
BUCKET_VECTORS = 1024
FOCUS_COORDINATES = 4
BANDS_PER_DOUBLING = 4

# Widen the pruning bounds by this much so that rounding errors cannot prune a tie.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or to null if it is null or not finite."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(embedding, quantize_component)


def find_top_k_by_inner_product(
    queries: DataFrame, items: DataFrame, k: int, *, tile_values: int = 2**21
) -> DataFrame:
    """Return up to `k` top items per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Self-matches
    by id are excluded, and ties go to the smaller id. Each task holds about `tile_values` vector
    components per side.

    Rows with a null id, vector or component are dropped. Vectors with fewer dimensions are
    zero-padded, and scores are clamped to the int64 range. A duplicate item can occupy several
    ranks, and queries with the same id share one ranking. An empty input returns no rows.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for.")
    spark = items.sparkSession
    apply_runtime_settings(spark)
    items = materialize(_with_norm_and_band(items), "vectors")
    seed_items = (
        items.orderBy(F.desc("length"), "vec_id").limit(BUCKET_VECTORS + k).toArrow()
    )
    queries = _with_norm_and_band(queries).drop("band").distinct()
    queries = materialize(_with_score_threshold(queries, seed_items, k), "queries")

    # Safe to collect: the norms of int64 vectors span a few hundred bands at most.
    band_aggs = (
        F.count("*").alias("rows"),
        F.max("length").alias("longest"),
        _max_dimension(),
    )
    bands = items.groupBy("band").agg(*band_aggs).collect()
    n_queries, query_dim = queries.agg(F.count("*"), _max_dimension()).first()
    tile_rows = max(
        tile_values // max(1, query_dim or 0, *(band.width for band in bands)), 1
    )
    rows_per_core = (
        sum(band.rows for band in bands) // spark.sparkContext.defaultParallelism
    )
    cell_rows = min(tile_rows, max(rows_per_core, BUCKET_VECTORS))
    n_blocks = n_queries // tile_rows + 1
    band_layout = nested_literal(
        [
            {**band.asDict(), "cells": math.ceil(band.rows / cell_rows)}
            for band in bands
        ],
        "array<struct<band: bigint, longest: double, cells: bigint>>",
    )

    query_bands = queries.select("*", F.inline(band_layout)).where(
        F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col("floor")
    )
    probes = query_bands.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks))
    )
    probes = probes.withColumn("cell", F.expr("explode(sequence(0L, cells - 1))"))
    n_cells = F.get(
        F.filter(band_layout, lambda entry: entry.band == F.col("band")), 0
    ).cells
    salted = salt_skewed_rows(items, F.xxhash64("vec_id", "length"), cell_rows).rows
    salted = salted.withColumn(
        "cell", (F.pmod("_hash", n_cells) + F.col("_salt")) % n_cells
    )
    salted = salted.drop("_hash", "_salt")
    salted = salted.withColumn(
        "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))")
    )

    tile_keys = ("block", "band", "cell")
    tiles = probes.groupBy(*tile_keys).cogroup(salted.groupBy(*tile_keys))
    matches = tiles.applyInArrow(
        lambda block, cell: _search_tile(block, cell, k),
        from_arrow_schema(_MATCHES_SCHEMA),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_norm_and_band(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    valid = typed.withColumn("length", norm).where(
        "vec_id IS NOT NULL AND length IS NOT NULL"
    )
    return valid.withColumn(
        "band", F.floor(F.log2(F.col("length") + 1) * BANDS_PER_DOUBLING)
    )


def _max_dimension() -> Column:
    return F.max(F.size("vector")).alias("width")


@dataclass(frozen=True)
class VectorBatch:
    """A matrix of equal-dimension vectors, one per row, with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_tables(cls, *tables: pa.Table) -> Iterator[VectorBatch]:
        """Yield one batch per table, zero-padded to the maximum dimension across all tables."""
        dims = (
            pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
        )
        max_dim = max(dim or 1 for dim in dims)
        for table in tables:
            flat, offsets = arrays.flatten_lists(table["vector"].combine_chunks())
            values = np.zeros((len(table), max_dim), np.int64)
            values[np.arange(max_dim) < np.diff(offsets)[:, None]] = flat
            yield cls(
                table["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1)
            )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> VectorBatch:
        return VectorBatch(self.ids[rows], self.values[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors stay zero."""
        return self.values / np.maximum(self.lengths, 1)[:, None]

    def products(self, other: VectorBatch, subscripts: str) -> np.ndarray:
        """Compute exact inner products, using floats when lossless and Python ints otherwise."""
        fits_float = self.lengths.max(initial=0) * other.lengths.max(initial=0) < 2**52
        left, right = (
            batch.values.astype(float if fits_float else object)
            for batch in (self, other)
        )
        scores = np.einsum(subscripts, left, right, optimize=bool(fits_float))
        return (
            scores if fits_float else scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        ).astype(np.int64)


def _with_score_threshold(
    queries: DataFrame, seed_items: pa.Table, k: int
) -> DataFrame:
    """Add the threshold column `floor`: each query's k-th highest score among `seed_items`."""

    def compute_thresholds(
        ids: pa.Array, vectors: pa.Array
    ) -> Iterator[list[np.ndarray]]:
        batch, seeds = VectorBatch.of_tables(
            pa.table({"vec_id": ids, "vector": vectors}), seed_items
        )
        for rows in _iter_bucket_slices(len(batch)):
            search = TopKSearch(
                batch[rows], np.full(len(batch[rows]), _INT64_INFO.min), k
            )
            search.scan(seeds)
            yield [search.floors]

    schema = pa.schema({"floor": pa.int64()})
    return with_arrow_columns(
        queries, compute_thresholds, schema, F.col("vec_id"), F.col("vector")
    )


def _search_tile(block: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """For each query in `block`, return the top-k items in `cell` that meet its score threshold."""
    if not (len(block) and len(cell)):
        return _MATCHES_SCHEMA.empty_table()
    queries, items = VectorBatch.of_tables(
        block, cell.sort_by([("length", "descending")])
    )
    thresholds = block["floor"].to_numpy()
    matches = []
    for rows in _iter_bucket_slices(len(queries)):
        search = TopKSearch(queries[rows], thresholds[rows], k)
        search.scan(items)
        query_idx, vec_id, score = search.best
        matches.append(
            pa.table(
                [search.queries.ids[query_idx], vec_id, score], schema=_MATCHES_SCHEMA
            )
        )
    return pa.concat_tables(matches)


def _iter_bucket_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + BUCKET_VECTORS)
        for start in range(0, count, BUCKET_VECTORS)
    )


class TopKSearch:
    """Running top-k search state for a batch of queries.

    Attributes:
        best: A 3-row array holding the query index, item id and score of each match.
        floors: The minimum score an item needs to enter each query's top k.
        verified: The number of inner products computed.
    """

    def __init__(self, queries: VectorBatch, thresholds: np.ndarray, k: int) -> None:
        self.queries = queries
        self.floors = thresholds.copy()
        self.k = k
        self.best = np.zeros((3, 0), np.int64)
        self.verified = 0
        unit_vectors = queries.directions()
        self._focus = np.argsort(-np.abs(unit_vectors), axis=1)[:, :FOCUS_COORDINATES]
        self._focus_values = np.take_along_axis(unit_vectors, self._focus, axis=1).clip(
            -1, 1
        )

    def scan(self, items: VectorBatch) -> None:
        """Search `items` one bucket at a time. They must be sorted by descending norm."""
        for rows in _iter_bucket_slices(len(items)):
            bucket = items[rows]
            upper_bounds = np.maximum(
                self.queries.lengths * bucket.lengths.max(), _TOLERANCE
            )
            min_cosines = self.floors / upper_bounds - _TOLERANCE
            is_active = min_cosines <= 1
            if not is_active.any():
                return
            # Above this threshold, the largest coordinate alone prunes half of all directions.
            is_selective = min_cosines > np.sqrt(1 - self._focus_values[:, 0] ** 2)
            self._prune_by_length(
                np.flatnonzero(is_active & ~is_selective), min_cosines, bucket
            )
            self._prune_by_coordinates(
                np.flatnonzero(is_active & is_selective), min_cosines, bucket
            )

    def _prune_by_length(
        self, active_idx: np.ndarray, min_cosines: np.ndarray, bucket: VectorBatch
    ) -> None:
        if not len(active_idx):
            return
        bucket = bucket[
            bucket.lengths >= min_cosines[active_idx].min() * bucket.lengths.max()
        ]
        scores = self.queries[active_idx].products(bucket, "qd,id->qi")
        query_idx, item_idx = np.nonzero(scores >= self.floors[active_idx, None])
        self.verified += scores.size
        self._keep_best(
            active_idx[query_idx], bucket.ids[item_idx], scores[query_idx, item_idx]
        )

    def _prune_by_coordinates(
        self, active_idx: np.ndarray, min_cosines: np.ndarray, bucket: VectorBatch
    ) -> None:
        """Prune items using bounds on each query's largest coordinates, then score the rest.

        By the triangle inequality, the angles that an item and a query make with an axis differ
        by at most the angle between the two vectors.
        """
        if not len(active_idx):
            return
        axis_angles = np.arccos(self._focus_values[active_idx])
        max_angle = np.arccos(min_cosines[active_idx, None])
        lower_bounds = np.cos(np.minimum(axis_angles + max_angle, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(axis_angles - max_angle, 0)) + _TOLERANCE
        coordinates = bucket.directions().T
        feasible = True
        for axis, low, high in zip(
            self._focus[active_idx].T, lower_bounds.T, upper_bounds.T
        ):
            feasible &= (coordinates[axis] >= low[:, None]) & (
                coordinates[axis] <= high[:, None]
            )
        query_idx, item_idx = np.nonzero(feasible)
        scores = np.zeros(len(query_idx), np.int64)
        for pairs in _iter_bucket_slices(len(query_idx)):
            left = self.queries[active_idx[query_idx[pairs]]]
            right = bucket[item_idx[pairs]]
            scores[pairs] = left.products(right, "pd,pd->p")
        self.verified += scores.size
        self._keep_best(active_idx[query_idx], bucket.ids[item_idx], scores)

    def _keep_best(
        self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        is_candidate = (score >= self.floors[query_idx]) & (
            vec_id != self.queries.ids[query_idx]
        )
        matches = np.hstack(
            [self.best, np.stack([query_idx, vec_id, score])[:, is_candidate]]
        )
        query_idx, _, score = matches = matches[
            :, np.lexsort((matches[1], ~matches[2], matches[0]))
        ]
        rank = np.arange(1, len(query_idx) + 1) - query_idx.searchsorted(query_idx)
        self.floors[query_idx[rank == self.k]] = score[rank == self.k]
        self.best = matches[:, rank <= self.k]
