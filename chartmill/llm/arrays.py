"""Flat NumPy views of a task's texts, which avoid Python loops over words or bytes.

A ragged array is stored as a flat array of values plus offsets (`bounds`): list `i` is
`values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**18
CODE_POINTS = 0x110000

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis of `values`. Empty lists sum to zero."""
    dtype = values.dtype if values.dtype.kind in "fu" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Look up `queries` in the ascending `keys` and return their values, or `default` if missing."""
    indices = keys[:-1].searchsorted(queries)
    return np.where(keys[indices] == queries, values[indices], default)


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array holding the bytes of each list."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert `text` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def flatten_text(texts: list[str]) -> tuple[str, np.ndarray]:
    """Return the concatenated texts and their character offsets."""
    return "".join(texts), counts_to_offsets([len(text) for text in texts])


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly `target_bytes` bytes, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // target_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


class CharacterLookupTable:
    """Applies a per-character function to code point arrays, caching each character's result."""

    def __init__(self, char_to_int: Callable[[str], int]) -> None:
        self._number_of = char_to_int
        self._known = np.full(CODE_POINTS, -1, np.int32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        cached = self._known.take(codes)
        if cached.min(initial=0) >= 0:
            return cached
        for code in np.unique(codes[cached < 0]).tolist():
            self._known[code] = self._number_of(chr(code))
        return self._known.take(codes)


class TokenizedWords:
    """A batch of texts split into words on ASCII whitespace (space and characters 9 to 13).

    Attributes:
        data, byte_bounds: The concatenated bytes and the byte offsets of each text.
        starts, ends: The start and end offsets of each word in `data`.
        bounds: The word offsets of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = flatten_bytes(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = self.starts.searchsorted(self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return as_binary(self.data, offsets).take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        offsets_in_word = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
        block_starts = np.repeat(self.starts, block_counts) + offsets_in_word
        bytes_left = np.repeat(self.ends, block_counts) - block_starts
        values = _mix_hash(
            windows[block_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return list_sums(
            _mix_hash(values + bytes_left.view(np.uint64)),
            counts_to_offsets(block_counts),
        )

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, truncated at its text's end."""
        hashes = self.hashes()
        remaining = self.remaining()
        ngram_hashes = hashes.copy()
        for step in range(1, min(ngram_size, len(self))):
            extended = ngram_hashes[:-step] * _GOLDEN + hashes[step:]
            np.copyto(ngram_hashes[:-step], extended, where=remaining[:-step] > step)
        return _mix_hash(ngram_hashes).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def distinct_in_lists(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each list and return its ascending values, their counts and the new offsets."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return values[run_starts[:-1]], np.diff(run_starts), run_starts.searchsorted(bounds)
