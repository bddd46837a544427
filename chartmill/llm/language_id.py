"""Identify the language of texts with error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits, and each bit has a logistic classifier over hashed
character n-grams. The prediction is the language whose codeword has the lowest loss, with each bit
weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
Codewords differ in many bits, so the prediction tolerates a few classifier errors.

The classifiers are trained on a bounded sample. Inference uses the full text and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm import arrays
from chartmill.llm.frames import with_arrow_columns, nested_literal, text_or_empty
from chartmill.llm.learning import (
    SPARSE_FIELDS,
    SparseRows,
    optimize_with_adam,
    fit_in_task,
    sigmoid,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
NGRAM_LENGTHS = (2, 3)
FEATURE_BITS = 15

_REGULARIZATION = 1e-5
# Fibonacci hashing: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = ord(" ")
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language identification model.

    Attributes:
        languages: The language labels, in the row order of `codewords` and `trust`.
        codewords: 1 or -1 for each language and bit.
        weights: The classifier weights, with one row per feature and one column per bit.
        trust: The weight of each bit in a language's loss, normalized to a row mean of 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, features: SparseRows) -> np.ndarray:
        """Return the weighted logistic loss of each text against each language's codeword."""
        margins = features.times(self.weights).astype(np.float64)
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        language_losses = (
            (np.where(codeword > 0, positive_loss, negative_loss) * bit_weights).sum(
                axis=1
            )
            for codeword, bit_weights in zip(self.codewords, self.trust)
        )
        return np.column_stack(list(language_losses))


def train_language_id_model(
    docs: DataFrame, max_examples: int = 8000
) -> LanguageIdModel:
    """Train a model on at most `max_examples` rows of `docs(doc_id, text, lang)`.

    The sample is stratified evenly by language and selected by a hash of the id. Rows with no
    language or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.withColumn("lang", F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    fractions = {
        lang: max_examples / len(counts) / count for lang, count in counts.items()
    }
    uniform_hash = (
        F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")) / 2.0**64 + 0.5
    )
    sample_key = uniform_hash / F.element_at(
        nested_literal(fractions, "map<string, double>"), F.col("lang")
    )
    sample = labelled.select(sample_key.alias("turn"), "lang", "text").filter(
        "turn <= 1"
    )
    sample = sample.filter(text_or_empty().rlike(r"\p{L}"))

    def featurize(texts: pa.Array) -> Iterator[list[pa.Array]]:
        return (features.to_arrow() for features in _extract_features(texts))

    examples = with_arrow_columns(
        sample, featurize, pa.schema(SPARSE_FIELDS), text_or_empty()
    ).drop("text")
    fitted = fit_in_task(examples, max_examples, _fit)
    return (
        LanguageIdModel(*fitted)
        if fitted
        else LanguageIdModel((), *np.zeros((3, 0, 0)))
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_lead: float = 0.2
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

    Scores sum to 1 across languages, and a text is ambiguous if the top two differ by less than
    `min_lead`. Ties are broken alphabetically. A text that is null or has no letters gets `und`
    with score 0 and is not ambiguous; the same applies to all texts if the model has no languages.
    Rows are classified independently, texts can be of any length, and empty input returns no rows.
    """
    if not model.languages:
        defaults = (UNDETERMINED, 0.0, False)
        return docs.withColumns(
            dict(zip(_PREDICTION_SCHEMA.names, map(F.lit, defaults)))
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    # Codewords differ in about half their bits, so the loss counts the same evidence that often.
    temperature = math.ceil(model.codewords.shape[1] / 2)

    def predict(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for features in _extract_features(texts):
            losses = model.losses(features)
            odds = np.exp((losses.min(axis=1, keepdims=True) - losses) / temperature)
            scores = np.sort(odds / odds.sum(axis=1, keepdims=True), axis=1)
            margin = scores[:, -1] - scores[:, :-1].max(axis=1, initial=0)
            has_letter = np.diff(features.bounds) > 0
            predicted = np.where(
                has_letter, losses.argmin(axis=1), len(model.languages)
            )
            yield labels.take(predicted), scores[:, -1] * has_letter, has_letter & (
                margin < min_lead
            )

    return with_arrow_columns(docs, predict, _PREDICTION_SCHEMA, text_or_empty())


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of 1 and -1 per language.

    Up to six languages use an exhaustive code. Beyond that, the code length grows logarithmically,
    and the code with the largest minimum Hamming distance is chosen from random balanced codes.
    """
    if n_languages <= 6:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced = np.tile(
        1 - 2 * (np.arange(n_languages)[:, None] % 2), 10 * n_languages.bit_length()
    )
    codes = (rng.permuted(balanced, axis=0) for _ in range(32))
    return min(
        codes,
        key=lambda code: (1.0 * code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _fit(examples: pa.Table) -> tuple:
    """Train the classifiers and return the fields of a `LanguageIdModel`."""
    languages = pc.unique(examples["lang"]).sort()
    code_matrix = codewords(len(languages))
    weights = np.zeros((2**FEATURE_BITS, code_matrix.shape[1]), np.float32)
    features = SparseRows.of_table(examples)
    labels = pc.index_in(examples["lang"], languages).to_numpy()
    # Balance the classes so that rare languages contribute as much as common ones.
    sample_weights = len(labels) / len(languages) / np.bincount(labels)[labels]

    def compute_gradients(rows: np.ndarray) -> list[np.ndarray]:
        batch = features.take(rows)
        bits = code_matrix[labels[rows]]
        errors = (
            -bits * sigmoid(-bits * batch.times(weights)) * sample_weights[rows, None]
        )
        return [
            batch.transposed_times(errors / len(rows), len(weights))
            + _REGULARIZATION * weights
        ]

    all_rows = np.arange(len(features))
    optimize_with_adam([weights], compute_gradients, all_rows, rate=0.1, steps=150)
    correct_counts = np.ones(code_matrix.shape)
    for rows in np.array_split(all_rows, len(all_rows) // 128 + 1):
        is_correct = features.take(rows).times(weights) * code_matrix[labels[rows]] > 0
        np.add.at(correct_counts, labels[rows], is_correct)
    bit_weights = correct_counts / correct_counts.mean(axis=1, keepdims=True)
    return tuple(languages.to_pylist()), code_matrix, weights, bit_weights


def _extract_features(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield the hashed character n-grams that contain a letter, one chunk of texts at a time."""
    normalize = arrays.CharacterLookupTable(_normalize_character)
    max_length = max(NGRAM_LENGTHS)
    for chunk in arrays.iter_slices(texts):
        padded = [f" {text}{' ' * max_length}" for text in texts[chunk].to_pylist()]
        joined, offsets = arrays.flatten_text(padded)
        letters = normalize(arrays.to_code_points(joined)).view(np.uint32)
        starts = np.flatnonzero(
            (letters[:-1] != _SPACE_CODE_POINT) | (letters[1:] != _SPACE_CODE_POINT)
        )
        hashes = np.zeros(len(starts), np.uint32)
        ngrams = []
        for length in range(1, max_length + 1):
            hashes = (hashes + letters[length - 1 :].take(starts)) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                ngrams.append(hashes >> np.uint32(32 - FEATURE_BITS))
        columns = np.column_stack(ngrams).ravel().view(np.int32)
        yield SparseRows.of_occurrences(
            columns, len(ngrams) * starts.searchsorted(offsets)
        )


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter, or that of a space for any other character."""
    return (
        ord(character.lower()[0])
        if regex.match(r"\p{L}", character)
        else _SPACE_CODE_POINT
    )
