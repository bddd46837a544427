"""Sparse feature matrices and gradient descent for the two small text classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmill.llm import arrays
from chartmill.llm.memory import iter_with_shared_heap

SPARSE_FIELDS = {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format, with the row offsets in `bounds`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_occurrences(cls, columns: np.ndarray, bounds: np.ndarray) -> SparseRows:
        """Build a matrix holding the square root of each column's relative frequency in its row.

        Rows have unit L2 norm regardless of text length, and one repeated feature cannot dominate.
        """
        distinct, counts, distinct_bounds = arrays.distinct_in_lists(columns, bounds)
        totals = np.repeat(np.diff(bounds), np.diff(distinct_bounds))
        return cls(
            distinct, np.sqrt(counts / totals, dtype=np.float32), distinct_bounds
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> SparseRows:
        """Build a matrix from an Arrow table with the `SPARSE_FIELDS` columns."""
        columns, bounds = arrays.flatten_lists(table["columns"].combine_chunks())
        return cls(
            columns, arrays.flatten_lists(table["values"].combine_chunks())[0], bounds
        )

    def to_arrow(self) -> list[pa.Array]:
        """Convert the matrix to Arrow arrays matching `SPARSE_FIELDS`."""
        return [
            arrays.as_lists(array, self.bounds) for array in (self.columns, self.values)
        ]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        entries = arrays.concat_ranges(self.bounds[indices], counts)
        return SparseRows(
            self.columns[entries],
            self.values[entries],
            arrays.counts_to_offsets(counts),
        )

    def extended(self, columns: np.ndarray, values: np.ndarray | float) -> SparseRows:
        """Return a copy with k entries appended per row. The arguments broadcast to (n_rows, k)."""
        columns, values = np.broadcast_arrays(columns, values)
        row_ends = np.repeat(self.bounds[1:], columns.shape[1])
        return SparseRows(
            np.insert(self.columns, row_ends, columns.ravel()),
            np.insert(self.values, row_ends, values.ravel()),
            self.bounds + columns.shape[1] * np.arange(len(self.bounds)),
        )

    def squared(self) -> SparseRows:
        """Return the element-wise square."""
        return SparseRows(self.columns, self.values**2, self.bounds)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix product `self @ weights`."""
        terms = weights.take(self.columns, axis=0) * self.values[:, None]
        return arrays.list_sums(terms, self.bounds)

    def transposed_times(self, matrix: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the matrix product `self.T @ matrix`, where `self` has `n_columns` columns."""
        counts = np.diff(self.bounds)
        weighted = (np.repeat(column, counts) * self.values for column in matrix.T)
        return np.column_stack(
            [np.bincount(self.columns, terms, n_columns) for terms in weighted]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_in_task(
    examples: DataFrame, limit: int, fit: Callable[[pa.Table], tuple]
) -> tuple | None:
    """Run `fit` on the first `limit` examples and return the parameters, or None for empty input.

    Examples are sorted by all columns, so the result does not depend on partitioning. Training
    runs in a single task, and only the parameters are collected to the driver.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            yield pa.record_batch(
                {"fitted": [pickle.dumps(fit(pa.Table.from_batches(non_empty)))]}
            )

    sample = examples.orderBy(*examples.columns).limit(limit).coalesce(1)
    results = sample.mapInArrow(
        lambda batches: iter_with_shared_heap(fit_partition(batches)), "fitted binary"
    ).collect()
    return pickle.loads(results[0].fitted) if results else None


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    examples: np.ndarray,
    rate: float,
    steps: int = 300,
    batch_size: int = 128,
) -> None:
    """Optimize `parameters` in place with Adam, calling `gradient_fn` on batches of `examples`.

    Batches are drawn with a fixed seed, so the same examples always produce the same model.
    """
    shuffled = np.random.default_rng(0).permutation(examples)
    batch_size = min(batch_size, len(examples))
    steps = max(steps, 2 * len(examples) // batch_size)
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        rows = shuffled.take(
            np.arange(step * batch_size, (step + 1) * batch_size), mode="wrap"
        )
        step_size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(rows), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-6)
