"""Test that tasks use the system allocator and restore the worker's Arrow memory pool."""

from __future__ import annotations

import pyarrow as pa
import pytest

from chartmill.llm.memory import call_with_shared_heap, iter_with_shared_heap


def backend() -> str:
    return pa.default_memory_pool().backend_name


def test_results_use_system_pool_and_remain_valid_after_release():
    original_backend = backend()
    assert list(iter_with_shared_heap(backend() for _ in range(2))) == [
        "system",
        "system",
    ]
    assert call_with_shared_heap(backend) == "system"
    assert call_with_shared_heap(pa.array, range(10**5)).to_pylist() == list(
        range(10**5)
    )
    assert backend() == original_backend


def test_restores_pool_after_error_or_early_close():
    original_backend = backend()
    with pytest.raises(ValueError):
        call_with_shared_heap(int, "no number")
    assert backend() == original_backend
    results = iter_with_shared_heap(range(3))
    next(results)
    results.close()
    assert backend() == original_backend
