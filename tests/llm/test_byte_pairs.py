"""Test that BPE token IDs match the tokenizers library and decode to the original text."""

from __future__ import annotations

import random
import struct
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartmill.llm import queries
from chartmill.llm.byte_pairs import EncodedBatch, Vocabulary, decode, encode
from tests.llm.corpora import (
    make_df,
    generate_text,
    records,
    with_conflicting_columns,
    with_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t'a1.0=é語 \x1c\x85",
    "'s",
    "'re",
    "'ll",
    "l",
    "<|endoftext|>",
    "<|end",
    " the",
]


def path() -> str:
    return queries.tokenizer_file(queries.BYTE_PAIR_FILE)


@cache
def both() -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(path()), Tokenizer.from_file(path())


def expected_ids(text: str | None) -> list[int]:
    return both()[1].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encoded_batch_matches_tokenizers_library(texts):
    batch = EncodedBatch(both()[0], pa.array(texts))
    actual = [
        ids[a:b].tolist() for ids, offsets in batch.ids() for a, b in pairwise(offsets)
    ]
    assert actual == [expected_ids(text) for text in texts]
    assert [length for chunk in batch.lengths() for length in chunk] == list(
        map(len, actual)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_cases_and_long_texts(spark, packed):
    rows = with_edge_case_rows(
        ["=" * 777 + "<|endoftext|>", generate_text(random.Random(1), 60000, "bb")]
    )
    encoded = encode(
        with_conflicting_columns(make_df(spark, rows)), path(), packed=packed
    )
    decoded = records(decode(encoded, path()))
    assert [(row["doc_id"], row["decoded_text"]) for row in decoded] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    for row in decoded:
        ids = expected_ids(row["text"])
        assert row["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert (row["n_tokens"], row["token"]) == (len(ids), "token")


def test_decode_tolerates_null_invalid_and_truncated_ids(spark):
    truncated = expected_ids("語😀")[:-1]
    rows = [(None,), ([],), ([64, None, -1, 10**6, 65],), (truncated,)]
    decoded = records(
        decode(make_df(spark, rows, token_ids=pa.list_(pa.int32())), path())
    )
    assert [row["decoded_text"] for row in decoded] == [
        "",
        "",
        "ab",
        both()[1].decode(truncated),
    ]


def test_round_trips_empty_input(spark):
    assert decode(encode(make_df(spark, []), path()), path()).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(queries.tokenizer_file("word_bpe_49k.json"))
