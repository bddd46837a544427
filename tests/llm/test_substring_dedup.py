"""Test that exactly the words in repeated n-grams are removed, regardless of partitioning."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm import substring_dedup
from chartmill.llm.arrays import TokenizedWords
from chartmill.llm.substring_dedup import remove_duplicate_substrings
from tests.comparison import sort_rows
from tests.llm.brute_force import find_repeated_positions, words_of
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    generate_text,
    records,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    long_text = generate_text(rng, 30000)
    boilerplate = generate_text(rng, 60)
    line = generate_text(rng, 20)
    texts = [
        generate_text(rng, 50),
        long_text,
        replace_random_words(rng, long_text, 150),
        "la " * 200,
        "tic tac " * 18,
    ]
    for length in (34, 35, 36, 80):
        passage = generate_text(rng, length)
        multiline = passage.replace(" ", " \n")
        texts += [
            f"{generate_text(rng, 9)} a {passage}",
            f"{multiline} b {generate_text(rng, 5)}",
        ]
    repeated = generate_text(rng, 40)
    halves = [generate_text(rng, 20), generate_text(rng, 20)]
    texts += [
        f"{repeated} between {repeated}",
        *halves,
        " ".join(halves),
        repeated.upper(),
    ]
    texts += [
        f"{generate_text(rng, n % 30)} {(boilerplate, line)[n % 2]} {generate_text(rng, 25)}"
        for n in range(120)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(30)]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    ("window", "options"),
    [(35, {}), (35, {"shard_bytes": 10000, "crowd": 2}), (7, {"crowd": 9})],
)
def test_removes_repeated_ngrams(spark, window, options):
    rows = make_corpus()
    cleaned = records(
        remove_duplicate_substrings(
            with_conflicting_columns(make_df(spark, rows)), window, **options
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in cleaned) == sort_rows(rows)
    for row, positions in zip(
        cleaned, find_repeated_positions([row["text"] for row in cleaned], window)
    ):
        words = words_of(row["text"])
        assert (row["n_words"], row["n_removed"]) == (len(words), len(positions))
        assert row["shard"] == "shard"
        assert {
            n for span in row["removed_spans"] for n in range(*span.values())
        } == positions
        assert words_of(row["kept_text"]) == [
            w for n, w in enumerate(words) if n not in positions
        ]
        assert positions or row["kept_text"] == row["text"]


def test_matches_passages_across_multiple_automata(monkeypatch):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_WORDS", 2)
    words = TokenizedWords(pa.array(["a b c d", "x a b c d b", "c a b", "ab c"]))
    mask = substring_dedup._build_passage_mask(words, [(0, 4), (0, 2), (1, 3)])
    assert np.flatnonzero(mask).tolist() == [0, 1, 2, 3, 5, 6, 7, 8, 11, 12]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_unchanged(spark, rows):
    cleaned = records(remove_duplicate_substrings(make_df(spark, rows)))
    assert [(row["doc_id"], row["kept_text"]) for row in cleaned] == rows
