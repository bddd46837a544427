"""Reduce the memory footprint of Python workers during and between tasks."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")


class SharedHeap:
    """Context manager that makes Arrow share NumPy's allocator and releases free memory on exit.

    Separate allocators would each retain their peak allocation. Spark reuses idle workers for
    later tasks, so that memory would count against the executor in other stages.
    """

    def __enter__(self) -> None:
        self._own_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())

    def __exit__(self, *exc_info: object) -> None:
        pa.set_memory_pool(self._own_pool)
        self._own_pool.release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)


def iter_with_shared_heap(results: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's lazily computed `results` inside a `SharedHeap` context."""
    with SharedHeap():
        yield from results


def call_with_shared_heap(func: Callable[..., Batch], *args: object) -> Batch:
    """Call `func` for one group of rows inside a `SharedHeap` context."""
    with SharedHeap():
        return func(*args)
