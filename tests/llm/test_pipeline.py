"""Test that each stage removes exactly the expected content from the previous stage's output."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    generate_text,
    records,
    with_conflicting_columns,
)

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def make_documents_df(spark, rows):
    data = [
        (doc_id, text, lang, None, len(text) if text else None)
        for doc_id, text, lang in rows
    ]
    return with_conflicting_columns(make_df(spark, data, **COLUMN_TYPES))


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (n, generate_text(rng, 150, lang) + "\n", lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean += [
        (40, generate_text(rng, 20000), None),
        (None, generate_text(rng, 50), "aa"),
    ]
    passage = generate_text(rng, 60)
    prefix = generate_text(rng, 70) + " x\n"
    suffix = "y  " + generate_text(rng, 70)
    overlapping = [(50, prefix + passage, "aa"), (51, f"{passage}\n{suffix}", "aa")]
    removals_by_stage = {
        "language_id": [
            (60, None, "aa"),
            (61, "", "aa"),
            (62, "1 2", "bb"),
            (63, "αβγ δε", None),
        ],
        "exact_dedup": [clean[0], (70, clean[1][1].strip(), "bb")],
        "jaccard_join": [
            (80, replace_random_words(rng, clean[2][1], 1), "aa"),
            (81, clean[4][1].upper(), "aa"),
        ],
        "substring_dedup": [(90, passage, "aa"), *overlapping],
    }
    docs = make_documents_df(
        spark, clean + [row for rows in removals_by_stage.values() for row in rows]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    plan = records(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages"))
    for stage in list(removals_by_stage):
        del removals_by_stage[stage]
        pending_removals = [row for rows in removals_by_stage.values() for row in rows]
        expected = clean + (
            pending_removals or [(50, prefix, "aa"), (51, suffix, "aa")]
        )
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{stage}")
        assert stage_df.dtypes == docs.dtypes
        assert_rows(stage_df, make_documents_df(spark, expected).collect())
    assert {row["doc_id"] for row in plan} == {doc_id for doc_id, _, _ in expected}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("exact_dedup", [1, 3]),
        ("jaccard_join", [1, 2, 3, None]),
        ("substring_dedup", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_standalone_stage_handles_nulls_ties_and_duplicates(spark, name, kept):
    rows = [(1, None), (2, ""), (3, "same"), (3, "same"), (4, "same"), (None, "same")]
    docs = make_documents_df(spark, [(doc_id, text, None) for doc_id, text in rows])
    assert_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, ""), zip(kept), "doc_id"
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
