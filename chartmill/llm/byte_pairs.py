"""Byte-level BPE encoding, using an inverted index of symbol pairs, and decoding.

For each batch in its partition, a task stores the distinct pre-tokens as one linked list of symbols
and indexes the positions of every mergeable pair. Merges are applied in ascending rank order, at
all positions at once, and only the pairs adjacent to a merge are reindexed. A merge only creates
pairs of higher rank, so this is equivalent to merging word by word. No shuffle is needed, and the
token ids match those of the tokenizers library.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm import arrays
from chartmill.llm.frames import with_arrow_columns, text_or_empty
from chartmill.llm.pretokens import Pretokenizer

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PACKED = np.dtype("<u4")
_NO_MERGE_RANK = -1
# Most ranks occur at so few positions that vectorized operations would cost more than a loop.
_FEW_POSITIONS = 32


def encode(docs: DataFrame, tokenizer_path: str, *, packed: bool = False) -> DataFrame:
    """Tokenize `text` without truncation and add `n_tokens` and `token_ids` columns.

    `token_ids` is an array or, if `packed`, a binary value of little-endian uint32s, the format
    training data loaders read. Special tokens in the text map to their ids, but none are inserted.
    Null or empty text produces no tokens. Rows are encoded independently, so document ids may be
    null or duplicated. Empty input produces empty output.
    """
    vocabulary = Vocabulary(tokenizer_path)
    id_type = pa.binary() if packed else pa.list_(pa.int32())
    to_arrow = arrays.as_binary if packed else arrays.as_lists

    def encode_batch(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        for ids, bounds in EncodedBatch(vocabulary, texts).ids():
            yield np.diff(bounds), to_arrow(ids.astype(_PACKED), bounds)

    output_schema = pa.schema({"n_tokens": pa.int64(), "token_ids": id_type})
    return with_arrow_columns(docs, encode_batch, output_schema, text_or_empty())


def count_bpe_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the same `n_tokens` column as `encode`, without materializing the token ids."""
    vocabulary = Vocabulary(tokenizer_path)

    def count_batch(texts: pa.Array) -> Iterator[tuple[np.ndarray]]:
        return zip(EncodedBatch(vocabulary, texts).lengths())

    return with_arrow_columns(
        docs, count_batch, pa.schema({"n_tokens": pa.int64()}), text_or_empty()
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode array or packed `token_ids` into a `decoded_text` column, keeping special tokens.

    Rows without ids decode to an empty string. Null ids, unknown ids and a truncated packed id are
    skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = Vocabulary(tokenizer_path).spellings
    unknown_id = len(token_bytes) - 1

    def decode_row(row: pa.Scalar) -> str:
        if not row.is_valid:
            return ""
        if isinstance(row, pa.ListScalar):
            ids = row.values.fill_null(unknown_id).to_numpy()
        else:
            ids = np.frombuffer(
                row.as_buffer(), _PACKED, row.as_buffer().size // _PACKED.itemsize
            )
        safe_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        return (
            arrays.flatten_bytes(token_bytes.take(safe_ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    def decode_batch(token_ids: pa.Array) -> Iterator[list[pa.Array]]:
        yield [pa.array(map(decode_row, token_ids), pa.string())]

    return with_arrow_columns(
        encoded_df,
        decode_batch,
        pa.schema({"decoded_text": pa.string()}),
        F.col("token_ids"),
    )


class Vocabulary:
    """Lookup tables loaded from a byte-level BPE file in the tokenizers library's format.

    Attributes:
        special: Maps each added token to its id.
        spellings: Token bytes, indexed by id. The last entry is empty and belongs to `nothing`.
        nothing: A sentinel id that is not a token and never merges.
        byte_ids: The token id of each byte value.
        merges: The left, right and merged token ids, indexed by rank.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} does not define a plain byte-level BPE tokenizer."
            )
        token_to_id = config["model"]["vocab"]
        remapped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(remapped_bytes)}

        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self.nothing = max(id_to_bytes) + 1
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(self.nothing + 1)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.byte_ids = np.int32(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )

        raw_merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        )
        self.merges = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs]
        )
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self._ranks = keys.argsort().astype(np.int32)
        self._keys = keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or `_NO_MERGE_RANK` if it has none."""
        keys = left.astype(np.int64) << 32 | right
        return arrays.lookup_sorted(self._keys, self._ranks, keys, _NO_MERGE_RANK)

    def rank_by_pair(self) -> dict[int, int]:
        """Return the rank of each mergeable pair, keyed by `left << 32 | right`."""
        return dict(zip(self._keys.tolist(), self._ranks.tolist()))


class PairIndex:
    """Stores words as linked lists of symbols and indexes pair positions by merge rank.

    A shared sentinel position precedes and follows every word. Index entries are invalidated
    lazily: they remain after a neighbour merges, and `_rank_at` identifies them as stale.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, bounds: np.ndarray
    ) -> None:
        sentinel_pos = len(symbols)
        self._vocabulary = vocabulary
        self._symbols = np.append(symbols, np.int32(vocabulary.nothing))
        self._next = np.arange(1, sentinel_pos + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel_pos, dtype=np.int32)
        self._next[bounds - 1] = self._previous[bounds] = sentinel_pos
        self._rank_at = np.full(sentinel_pos + 1, _NO_MERGE_RANK, np.int32)
        self._cells = [
            *map(memoryview, (self._symbols, self._next, self._previous, self._rank_at))
        ]
        self._rank_by_pair = vocabulary.rank_by_pair()
        self._positions: dict[int, list[Sequence[int]]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel_pos, arrays.SLICE_BYTES):
            self._file(np.arange(start, min(start + arrays.SLICE_BYTES, sentinel_pos)))

    def merge_all(self) -> np.ndarray:
        """Apply all merges, leaving each token at its first position and `nothing` at the rest."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            position_lists = self._positions.pop(rank)
            if sum(map(len, position_lists)) <= _FEW_POSITIONS:
                self._merge_singly(
                    rank, sorted(map(int, chain.from_iterable(position_lists)))
                )
                continue
            candidates = np.concatenate(position_lists)
            valid_positions = candidates[self._rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(rank, valid_positions)
        return self._symbols[:-1]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left_id, right_id, merged_id = self._vocabulary.merges[rank]
        if left_id == right_id:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = (
            merged_id,
            self._vocabulary.nothing,
        )
        self._rank_at[right_positions] = _NO_MERGE_RANK
        self._next[positions], self._previous[successors] = successors, positions
        self._file(np.concatenate([self._previous[positions], positions]))

    def _merge_singly(self, rank: int, sorted_positions: list[int]) -> None:
        symbols, next_pos, prev_pos, rank_at = self._cells
        merged_id = int(self._vocabulary.merges[rank, 2])
        for pos in sorted_positions:
            if rank_at[pos] != rank:
                continue
            right_pos = next_pos[pos]
            successor = next_pos[right_pos]
            symbols[pos], symbols[right_pos] = merged_id, self._vocabulary.nothing
            rank_at[right_pos] = _NO_MERGE_RANK
            next_pos[pos], prev_pos[successor] = successor, pos
            for start in (prev_pos[pos], pos):
                pair_key = symbols[start] << 32 | symbols[next_pos[start]]
                rank_at[start] = new_rank = self._rank_by_pair.get(
                    pair_key, _NO_MERGE_RANK
                )
                if new_rank != _NO_MERGE_RANK:
                    self._list(new_rank, (start,))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps = np.append(False, positions[1:] == self._next[positions[:-1]])
        run_start = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions` by merge rank."""
        ranks = self._vocabulary.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NO_MERGE_RANK]
        )
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts = arrays.run_start_mask(ranks).nonzero()[0]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            self._list(rank, positions[start:end])

    def _list(self, rank: int, positions: Sequence[int]) -> None:
        if rank not in self._positions:
            self._positions[rank] = []
            heapq.heappush(self._active_ranks, rank)
        self._positions[rank].append(positions)


class EncodedBatch:
    """Encodes each distinct pre-token in a batch once and maps each text to its pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        distinct_pretokens, self._parts = _index_pretokens(
            Pretokenizer(vocabulary.special), texts
        )
        data, bounds = arrays.flatten_bytes(distinct_pretokens)
        symbols = vocabulary.byte_ids[data]
        for token, token_id in vocabulary.special.items():
            index = distinct_pretokens.index(token.encode()).as_py()
            if index >= 0:
                symbols[bounds[index] : bounds[index + 1]] = vocabulary.nothing
                symbols[bounds[index]] = token_id
        symbols = PairIndex(vocabulary, symbols, bounds).merge_all()
        token_positions = np.flatnonzero(symbols != vocabulary.nothing)
        self._ids = symbols[token_positions]
        self._starts = token_positions.searchsorted(bounds)
        self._counts = np.diff(self._starts)

    def lengths(self) -> Iterator[np.ndarray]:
        """Yield the per-text token counts for each chunk of texts."""
        return (
            arrays.list_sums(self._counts[indices], bounds)
            for indices, bounds in self._parts
        )

    def ids(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text offsets for each chunk of texts."""
        for indices, bounds in self._parts:
            counts = self._counts[indices]
            ids = self._ids[arrays.concat_ranges(self._starts[indices], counts)]
            yield ids, arrays.counts_to_offsets(counts)[bounds]


def _index_pretokens(
    pretokenizer: Pretokenizer, texts: pa.Array
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a dictionary of distinct pre-tokens, plus each chunk's indices and text offsets."""
    split_chunks = (
        pretokenizer.split(texts[rows]) for rows in arrays.iter_slices(texts)
    )
    chunks = [
        (pretokens.dictionary_encode(), bounds) for pretokens, bounds in split_chunks
    ]
    unified = pa.concat_arrays(
        [chunk.dictionary for chunk, _ in chunks]
    ).dictionary_encode()
    dictionary_offsets = arrays.counts_to_offsets(
        [len(chunk.dictionary) for chunk, _ in chunks]
    )
    return unified.dictionary, [
        (unified.indices[offset:].take(chunk.indices).to_numpy(), bounds)
        for offset, (chunk, bounds) in zip(dictionary_offsets, chunks)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and pretokenizer.get("use_regex", True)
        and not (config["normalizer"] or pretokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
