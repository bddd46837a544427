"""Test that the factorisation machine computes and learns pairwise feature interactions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartmill.llm.learning import SparseRows
from chartmill.llm.quality import (
    FactorizationMachine,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    make_df,
    generate_text,
    records,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())
    )


def test_scores_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    dense = (
        rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.6) * np.arange(5)[:, None] / 4
    )
    row_idx, col_idx = np.nonzero(dense)
    features = SparseRows(
        col_idx, dense[row_idx, col_idx], row_idx.searchsorted(np.arange(6))
    )
    bias, weights, factors = parameters = [
        rng.normal(size=size) for size in (1, (6, 1), (6, 3))
    ]
    model = FactorizationMachine(*parameters)
    labels = np.array([0, 1, 1, 0, 1])

    def compute_log_odds() -> np.ndarray:
        pairs = combinations(range(6), 2)
        interactions = sum(
            factors[i] @ factors[j] * dense[:, i] * dense[:, j] for i, j in pairs
        )
        return bias + dense @ weights[:, 0] + interactions

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * compute_log_odds()).mean()

    assert model.log_odds(features) == pytest.approx(compute_log_odds())
    for parameter, gradient in zip(parameters, model.gradients(features, labels)):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_learns_interactions_between_text_and_metadata(spark):
    rng = random.Random(2)
    lang_sites = [
        (rng.choice(["aa", "bb"]), rng.choice(["forum", None])) for _ in range(2500)
    ]
    rows = [
        (n, generate_text(rng, 30, lang), site)
        for n, (lang, site) in enumerate(lang_sites)
    ]
    labels = [int((lang == "aa") == (site is None)) for lang, site in lang_sites]
    docs = with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), site=pa.string())
    )
    label_rows = [
        *enumerate(labels[:2000]),
        (0, labels[0]),
        (1, None),
        (2, 7),
        (None, 1),
        (10**6, 0),
    ]
    model = train_quality_model(
        docs, make_labels_df(spark, label_rows), ["site"], max_examples=1500
    )

    held_out = records(score_quality(docs.filter("doc_id >= 2000"), model))
    assert (
        np.mean([(row["score"] > 0.5) == labels[row["doc_id"]] for row in held_out])
        > 0.97
    )

    edge_case_rows = with_edge_case_rows(
        [generate_text(rng, 10), generate_text(rng, 90000)]
    )
    edge_case_docs = with_conflicting_columns(
        make_df(spark, edge_case_rows)
    ).withColumn("site", F.lit("unseen"))
    scored = records(score_quality(edge_case_docs, model))
    assert [(row["doc_id"], row["text"]) for row in scored] == edge_case_rows
    assert all(0 <= row["score"] <= 1 and row["label"] == "label" for row in scored)
    texts = {text or "" for _, text in edge_case_rows}
    assert len({(row["text"] or "", row["score"]) for row in scored}) == len(texts)


def test_scores_one_half_when_training_set_is_empty(spark):
    model = train_quality_model(make_df(spark, []), make_labels_df(spark, []))
    assert (
        score_quality(make_df(spark, [(1, "some text")]), model).first()["score"] == 0.5
    )
    assert score_quality(make_df(spark, []), model).isEmpty()
