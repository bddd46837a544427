"""Remove every passage that occurs more than once in a corpus, using Aho-Corasick automata.

The set of duplicate passages grows with the corpus and does not fit in a single automaton, so the
documents are partitioned into small shards and each shard compiles only its own passages.

1. Filter. A window's anchor (minimizer) is its n-gram with the smallest hash, and consecutive
   windows with the same anchor form a segment. Equal windows have equal anchors, so a segment whose
   anchor is unique in the corpus contains no duplicate windows.
2. Verify. Each shard emits its distinct candidate segments with their counts, and these are
   shuffled by anchor. Comparing their words gives the passages whose windows are all duplicated.
   Segments with a hot anchor are split into single windows, which spreads them across all tasks.
3. Match. Each shard compiles its verified passages and streams its documents through the automata
   to find every occurrence.

Hashes only determine where words are compared, so the result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, groupby, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chartmill.llm import arrays
from chartmill.llm.arrays import TokenizedWords
from chartmill.llm.frames import (
    with_arrow_columns,
    materialize_with_cleanup,
    unwrap_struct,
    wrap_in_struct,
)
from chartmill.llm.memory import call_with_shared_heap, iter_with_shared_heap
from chartmill.llm.salting import salt_skewed_rows
from chartmill.operators.joins import lookup
from chartmill.scratch import materialize
from chartmill.session import apply_runtime_settings

# An automaton uses about 250 bytes per passage word.
AUTOMATON_WORDS = 2**18
# Cap the length of merged overlapping passages, because the library frees its trie recursively.
JOINED_WORDS = 1024

_ROW_BYTES = 128
_DIGIT_BITS = 5
_ANCHORS_SCHEMA = pa.schema(
    {"anchor": pa.list_(pa.int64()), "sightings": pa.list_(pa.int32())}
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "words": pa.binary(),
        "copies": pa.int32(),
        "shard": pa.int64(),
        "start": pa.int32(),
    }
)
_PASSAGES_SCHEMA = pa.schema(
    {"shard": pa.int64(), "start": pa.int32(), "end": pa.int32(), "copies": pa.int32()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.string(),
    }
)


class Segment(NamedTuple):
    """Space-terminated words occurring `copies` times in a shard, first at word offset `start`."""

    anchor: int | None
    words: bytes
    copies: int
    shard: int
    start: int


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, *, shard_bytes: int = 2**21, crowd: int = 1024
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in `docs`.

    All occurrences are removed, including the first and any repeats within a document. Adds
    `n_words`, `n_removed`, `removed_spans` (word offsets `[start, end)`) and `kept_text` (the
    remaining text with its whitespace preserved). `crowd` is the occurrence count above which an
    anchor is treated as a hot key and split. It and `shard_bytes` bound task memory and do not
    affect the result.

    Null text has no words and stays null; text shorter than a window is unchanged. Ids are only
    used for partitioning and may be null. Identical rows count as duplicates and may span many
    shards. Text length is limited only by task memory. Empty input produces empty output.
    """
    if window < 1 or crowd < 2:
        raise ValueError(
            "A window has at least one word, and a crowd at least two sightings."
        )
    spark = docs.sparkSession
    apply_runtime_settings(spark)
    docs = docs.withColumn("text", F.col("text").cast("string"))
    sharded = partition_into_shards(docs, shard_bytes)
    repeated_anchors = materialize_with_cleanup(
        spark, "anchors", lambda: _find_repeated_anchors(sharded, window, crowd)
    )

    # Both passes reuse the same shuffle of the documents.
    docs_by_shard = sharded.groupBy("shard")
    segments = docs_by_shard.cogroup(repeated_anchors.groupBy("shard")).applyInArrow(
        lambda shard, anchors: call_with_shared_heap(
            _find_candidate_segments, shard, anchors, window
        ),
        from_arrow_schema(_SEGMENTS_SCHEMA),
    )
    shuffled_segments = segments.repartition(F.coalesce("anchor", F.xxhash64("words")))
    passages = shuffled_segments.sortWithinPartitions("anchor", "words").mapInArrow(
        lambda batches: iter_with_shared_heap(
            _verify_duplicate_passages(batches, window, crowd)
        ),
        from_arrow_schema(_PASSAGES_SCHEMA),
    )
    deduplicated = docs_by_shard.cogroup(passages.groupBy("shard")).applyInArrow(
        lambda shard, shard_passages: call_with_shared_heap(
            _remove_passages, shard, shard_passages
        ),
        StructType([sharded.schema["row"], *from_arrow_schema(_RESULT_SCHEMA)]),
    )
    return unwrap_struct(deduplicated, *_RESULT_SCHEMA.names)


def partition_into_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Wrap each document in a `row` struct and assign it a `shard` of about `shard_bytes` of text."""
    row_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)) + _ROW_BYTES
    salted, total_bytes = salt_skewed_rows(
        wrap_in_struct(docs),
        F.xxhash64("row.doc_id", "row.text"),
        shard_bytes,
        row_bytes,
    )
    n_shards = max(
        total_bytes // shard_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    return salted.selectExpr(
        "row", f"(pmod(_hash, {n_shards}) + _salt) % {n_shards} AS shard"
    )


def _find_repeated_anchors(sharded: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return each shard's anchors that repeat in the corpus, flagging hot anchors as `crowded`."""

    def count_anchors(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        for row_slice in arrays.iter_slices(texts):
            words = TokenizedWords(texts[row_slice])
            starts, _, anchors = _split_into_segments(words, window)
            segment_offsets = starts.searchsorted(words.bounds)
            anchors, counts, offsets = arrays.distinct_in_lists(
                anchors, segment_offsets
            )
            yield arrays.as_lists(anchors, offsets), arrays.as_lists(counts, offsets)

    doc_anchors = with_arrow_columns(
        sharded, count_anchors, _ANCHORS_SCHEMA, F.col("row.text")
    ).drop("row")
    anchor_counts = materialize(doc_anchors, "sightings").select(
        "shard", F.inline(F.arrays_zip(*_ANCHORS_SCHEMA.names))
    )
    totals = (
        anchor_counts.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .where("total > 1")
    )
    repeated_anchors = lookup(
        anchor_counts.drop("sightings"), totals, ["anchor"], "inner"
    )
    return repeated_anchors.select(
        "shard", "anchor", (F.col("total") > crowd).alias("crowded")
    )


def _split_into_segments(
    words: TokenizedWords, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word offset, window count and anchor of each segment."""
    ngram_size = window // 3 + 1
    hashes = words.gram_hashes(ngram_size)
    # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
    minimizers = hashes >> 32 << 32 | np.arange(len(words))
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    window_starts = np.flatnonzero(words.remaining() >= window)
    anchor_positions = minimizers[window_starts] & 0xFFFFFFFF
    run_starts = np.flatnonzero(arrays.run_start_mask(anchor_positions))
    return (
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
        hashes[anchor_positions[run_starts]],
    )


def _sort_shard(shard: pa.Table) -> tuple[pa.StructArray, TokenizedWords]:
    """Sort a shard's rows by text and tokenise them, so word offsets are stable across passes."""
    rows = shard["row"].combine_chunks()
    rows = rows.take(pc.sort_indices(rows.field("text")))
    return rows, TokenizedWords(rows.field("text"))


def _find_candidate_segments(
    shard: pa.Table, suspects: pa.Table, window: int
) -> pa.Table:
    """Return a shard's distinct segments whose anchor is among the repeated anchors in `suspects`.

    Segments with a hot anchor are split into single windows.
    """
    if not len(suspects):
        return _SEGMENTS_SCHEMA.empty_table()
    _, words = _sort_shard(shard)
    starts, window_counts, anchors = _split_into_segments(words, window)
    repeated_anchors = suspects["anchor"].to_numpy()
    is_hot = suspects["crowded"].to_numpy()
    unsplit_mask = np.isin(anchors, repeated_anchors[~is_hot])
    split_mask = np.isin(anchors, repeated_anchors[is_hot])
    window_starts = arrays.concat_ranges(starts[split_mask], window_counts[split_mask])
    ends = (
        np.concatenate([(starts + window_counts - 1)[unsplit_mask], window_starts])
        + window
    )
    starts = np.concatenate([starts[unsplit_mask], window_starts])
    anchors = anchors[unsplit_mask].tolist() + [None] * len(window_starts)

    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    buffer, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(words.spellings(), empty, space)
    )
    buffer = buffer.tobytes()
    counts = Counter()
    first_seen = {}
    for anchor, start, byte_start, byte_end in zip(
        anchors, starts.tolist(), offsets[starts], offsets[ends]
    ):
        text = buffer[byte_start:byte_end]
        counts[text] += 1
        first_seen.setdefault(text, (anchor, start))
    shard_id = suspects["shard"][0].as_py()
    segments = [
        Segment(anchor, text, counts[text], shard_id, start)
        for text, (anchor, start) in first_seen.items()
    ]
    return pa.table(list(zip(*segments)), schema=_SEGMENTS_SCHEMA)


def _verify_duplicate_passages(
    batches: Iterable[pa.RecordBatch], window: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate passages in segments that are sorted by anchor and words.

    An anchor has at most `crowd` segments, so it fits in one chunk. A single window can come from
    more shards than that, but its first chunk is then enough to confirm it as a duplicate.
    """

    def iter_passages() -> Iterator[tuple[int, int, int, int]]:
        segments = (
            Segment(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for _, group in groupby(
            segments, lambda row: row.words if row.anchor is None else row.anchor
        ):
            counts = Counter()
            while chunk := list(islice(group, crowd)):
                for segment in chunk:
                    counts[segment.words] += segment.copies
                spans = _find_repeated_spans(counts, window)
                for _, text, count, shard, offset in chunk:
                    for start, end in spans[text]:
                        yield shard, offset + start, offset + end, count

    passages = iter_passages()
    while rows := list(islice(passages, 2**14)):
        yield pa.record_batch(list(zip(*rows)), schema=_PASSAGES_SCHEMA)


def _find_repeated_spans(
    copies: Mapping[bytes, int], window: int
) -> dict[bytes, list[list[int]]]:
    """Return the word spans covered by duplicate windows for each segment of one anchor."""
    if min(copies.values()) > 1:
        return {text: [[0, text.count(b" ")]] for text in copies}
    windows_by_segment, window_counts = {}, Counter()
    for text, count in copies.items():
        offsets = [0, *accumulate(len(word) + 1 for word in text.split())]
        windows_by_segment[text] = [
            text[start:end] for start, end in zip(offsets, offsets[window:])
        ]
        window_counts.update(windows_by_segment[text] * min(count, 2))
    return {
        text: _merge_overlapping_spans(
            (i, i + window)
            for i, words in enumerate(windows)
            if window_counts[words] > 1
        )
        for text, windows in windows_by_segment.items()
    }


def _merge_overlapping_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans up to `JOINED_WORDS` in length. Spans must be in ascending order."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start < merged[-1][1] and end - merged[-1][0] <= JOINED_WORDS:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_passages(shard: pa.Table, passages: pa.Table) -> pa.Table:
    """Remove the passages from a shard's texts and return its rows with the result columns."""
    rows, words = _sort_shard(shard)
    sorted_passages = sorted(
        zip(*passages.select(["start", "end", "copies"]).to_pydict().values())
    )
    # Don't merge passages that repeat within the shard: each copy may have different neighbours.
    spans = [(start, end) for start, end, copies in sorted_passages if copies > 1]
    spans += _merge_overlapping_spans(
        (start, end) for start, end, copies in sorted_passages if copies == 1
    )
    removed_mask = (
        _build_passage_mask(words, spans) if spans else np.zeros(len(words), bool)
    )

    padded_mask = np.concatenate([[False], removed_mask, [False]])
    is_boundary = padded_mask[1:] != padded_mask[:-1]
    is_boundary[words.bounds] = True
    starts = np.flatnonzero(is_boundary & padded_mask[1:])
    ends = np.flatnonzero(is_boundary & padded_mask[:-1])
    span_offsets = starts.searchsorted(words.bounds)
    doc_indices = arrays.owners(span_offsets)
    doc_starts = words.bounds[doc_indices]
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    # Remove each span together with its trailing whitespace.
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[doc_indices + 1])
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    kept_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    kept_text = arrays.as_binary(
        kept_bytes,
        words.byte_bounds
        - arrays.counts_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    kept_text = pc.if_else(
        rows.field("text").is_valid(),
        kept_text.cast(pa.binary()).view(pa.string()),
        None,
    )

    counts = np.diff(words.bounds), arrays.list_sums(removed_mask, words.bounds)
    columns = [rows, *counts, arrays.as_lists(relative_spans, span_offsets), kept_text]
    return pa.table(columns, ["row", *_RESULT_SCHEMA.names])


def _build_passage_mask(words: TokenizedWords, spans: list) -> np.ndarray:
    """Return a mask of the words covered by any occurrence of a passage `words[start:end]`."""
    encoded_text, width = _encode_words_as_digits(words)
    mask = np.zeros(len(words), bool)
    for automaton in _build_automata(encoded_text, width, spans):
        # Matches are ordered by end position, so the longest match from each word is written last.
        match_ends = np.zeros(len(words), np.int64)
        for doc_start, doc_end in pairwise(words.bounds.tolist()):
            for end_index, length in automaton.iter(
                encoded_text[doc_start * width : doc_end * width]
            ):
                end = doc_start + (end_index + 1) // width
                match_ends[end - length] = end
        mask |= np.maximum.accumulate(match_ends) > np.arange(len(words))
    return mask


def _encode_words_as_digits(words: TokenizedWords) -> tuple[str, int]:
    """Dictionary-encode words as fixed-width digits; return the string and the digits per word.

    The automata scan a node's children linearly, so a small alphabet is faster. The first digit of
    each word uses a separate character range, which prevents matches from starting mid-word.
    """
    encoded = words.spellings().dictionary_encode()
    shifts = range(0, len(encoded.dictionary).bit_length(), _DIGIT_BITS)
    word_ids = encoded.indices.to_numpy()
    digits = np.column_stack([(word_ids >> shift).astype(np.uint8) for shift in shifts])
    digits &= 2**_DIGIT_BITS - 1
    digits[:, 0] += 2**_DIGIT_BITS
    return (digits + ord("0")).tobytes().decode("ascii"), len(shifts)


def _build_automata(
    encoded_text: str, width: int, spans: list
) -> Iterator[ahocorasick.Automaton]:
    """Lazily compile the passages into automata of about `AUTOMATON_WORDS` words each."""
    cumulative_sizes = accumulate(end - start for start, end in spans)
    for _, chunk in groupby(
        zip(cumulative_sizes, spans), lambda pair: pair[0] // AUTOMATON_WORDS
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for _, (start, end) in chunk:
            automaton.add_word(encoded_text[start * width : end * width], end - start)
        automaton.make_automaton()
        yield automaton
