"""Test language identification on held-out texts and flagging of ambiguous texts."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm.language_id import (
    codewords,
    identify_languages,
    train_language_id_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_df,
    generate_text,
    records,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    languages = ["aa"] * 900 + ["bb"] * 60 + ["cc"] * 30 + ["dd"] * 10
    rows = [
        (n, generate_text(rng, rng.randint(5, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [rows[0], (None, "kalo", "aa"), (-1, None, "xx"), (-2, "a", None)]
    return make_labelled_df(spark, rows)


@pytest.fixture(scope="module")
def model(examples):
    return train_language_id_model(examples, max_examples=200)


def predict_languages(spark, model, texts) -> list[dict]:
    return records(identify_languages(make_df(spark, enumerate(texts)), model))


def test_classifies_held_out_texts_even_with_one_inverted_classifier(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 25
    texts = [generate_text(rng, rng.randint(8, 40), lang).title() for lang in languages]
    assert model.languages == tuple(SYLLABLES)
    assert not any(row["ambiguous"] for row in predict_languages(spark, model, texts))
    one_bit_flipped = replace(model, weights=model.weights * np.float32([-1, *[1] * 6]))
    for variant in (model, one_bit_flipped):
        assert [
            row["lang_pred"] for row in predict_languages(spark, variant, texts)
        ] == languages


def test_classifies_full_text_and_flags_unknown_script_as_ambiguous(spark, model):
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 5000, 'aa')} {generate_text(rng, 90000, 'cc')}"
    mixed, unknown = predict_languages(spark, model, [mixed_text, "αβγ δεζ ηθι"])
    assert mixed["lang_pred"] == "cc" and not mixed["ambiguous"]
    assert unknown["lang_pred"] in model.languages and unknown["ambiguous"]


def test_classifies_edge_cases_and_preserves_input_columns(spark, model):
    rows = with_edge_case_rows(["kalo mitu"])
    predictions = records(
        identify_languages(with_conflicting_columns(make_df(spark, rows)), model)
    )
    assert [(row["doc_id"], row["text"]) for row in predictions] == rows
    for row in predictions:
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        assert 0 <= row["score"] <= 1 and row["turn"] == "turn"
    assert identify_languages(make_df(spark, []), model).isEmpty()


def test_training_is_independent_of_row_order(examples, model):
    retrained = train_language_id_model(examples.repartition(3), max_examples=200)
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([(1, "kalo", "aa")], "aa")]
)
def test_training_on_fewer_than_two_languages(spark, rows, language):
    model = train_language_id_model(make_labelled_df(spark, rows))
    assert [row["lang_pred"] for row in predict_languages(spark, model, ["x", ""])] == [
        language,
        "und",
    ]


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40, 200])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codebook = codewords(languages)
    assert min((a != b).mean() for a, b in combinations(codebook, 2)) >= 0.3
    assert (np.abs(codebook.sum(axis=0)) < languages).all()
