"""Test that unigram token counts match a reference Viterbi search over each full text."""

from __future__ import annotations

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chartmill.llm import queries
from chartmill.llm.token_counts import (
    UNKNOWN_PENALTY,
    UnigramModel,
    count_tokens,
    get_piece_scores,
)
from tests.llm.brute_force import best_segmentation
from tests.llm.corpora import (
    make_df,
    generate_text,
    records,
    with_conflicting_columns,
    with_edge_case_rows,
)


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abéz語", max_size=12), max_size=5),
)
def test_trie_finds_best_segmentation_including_ties(scores, texts):
    actual = UnigramModel(scores, spells_bytes=True).measure(texts)
    unk_score = min(scores.values()) - UNKNOWN_PENALTY
    assert list(zip(*actual)) == [
        best_segmentation(text, scores, unk_score) for text in texts
    ]


def test_counts_match_reference_for_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    path = queries.tokenizer_file(queries.PIECE_FILE)
    rows = with_edge_case_rows(
        [generate_text(rng, 30, "dd"), generate_text(rng, 12000, "cc")]
    )
    processor = SentencePieceProcessor(model_file=path)
    scores = get_piece_scores(processor)

    actual = records(count_tokens(with_conflicting_columns(make_df(spark, rows)), path))
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row in actual:
        text = processor.normalize(row["text"] or "")
        count, score = best_segmentation(
            text, scores, min(scores.values()) - UNKNOWN_PENALTY
        )
        assert (row["n_tokens"], row["log_probability"]) == (
            count,
            pytest.approx(score),
        )
        assert row["a.b"] == "a.b"
    assert count_tokens(make_df(spark, []), path).isEmpty()


def test_counts_match_sentencepiece_for_unigram_model(spark, tmp_path):
    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        """Serialize one SentencePiece vocabulary entry as a protocol buffer."""
        body = b"\x0a" + bytes([len(text.encode())]) + text.encode()
        body += b"\x15" + struct.pack("<f", score) + b"\x18" + bytes([piece_type])
        return b"\x0a" + bytes([len(body)]) + body

    rng = random.Random(2)
    corpus = "▁" + generate_text(rng, 200).replace(" ", "▁")
    pieces = sorted(
        {corpus[i : i + size] for i in range(len(corpus)) for size in (1, 2, 3, 5)}
    )
    path = tmp_path / "unigram.model"
    entries = (serialize_piece(text, -rng.uniform(2, 12), 1) for text in pieces)
    path.write_bytes(serialize_piece("<unk>", 0, 2) + b"".join(entries))

    texts = [generate_text(rng, 20) for _ in range(50)]
    actual = records(count_tokens(make_df(spark, enumerate(texts)), str(path)))
    encoder = SentencePieceProcessor(model_file=str(path))
    assert [row["n_tokens"] for row in actual] == [
        len(encoder.encode(text)) for text in texts
    ]
