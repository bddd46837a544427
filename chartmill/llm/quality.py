"""Score text quality with a factorisation machine (Rendle, 2010).

The features are hashed words, text statistics and hashed metadata. Each feature has a weight and a
latent factor vector, and each pairwise interaction is the inner product of two such vectors. The
sum over all pairs equals half of (the square of the sum minus the sum of the squares), so scoring
is linear in the number of non-zero features.

The model is trained on a bounded sample. Scoring reads each text in full and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm import arrays
from chartmill.llm.frames import with_arrow_columns, text_or_empty
from chartmill.llm.learning import (
    SPARSE_FIELDS,
    SparseRows,
    optimize_with_adam,
    fit_in_task,
    sigmoid,
)

WORD_FEATURES = 2**14
METADATA_FEATURES = 2**10

_SENTENCE_MARKS = ".,;:?'\"()-"
# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
    "\n",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_STATISTICS_OFFSET = WORD_FEATURES + METADATA_FEATURES
_NUM_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS
# L2 regularisation strengths for the weights and factors, in equivalent training examples.
_WEIGHT_PRIOR, _FACTOR_PRIOR = 1.0, 10.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a `bias`, plus a row of `weights` (one column) and `factors` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return each row's logit: the sum of the bias, linear terms and pairwise interactions."""
        return self._forward(features)[0]

    def gradients(self, features: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss for the bias, weights and factors."""
        log_odds, factor_sums = self._forward(features)
        errors = ((sigmoid(log_odds) - labels) / len(features))[:, None]
        n_features = len(self.weights)
        self_terms = (
            features.squared().transposed_times(errors, n_features) * self.factors
        )
        all_terms = features.transposed_times(errors * factor_sums, n_features)
        return [
            errors.sum(axis=0),
            features.transposed_times(errors, n_features),
            all_terms - self_terms,
        ]

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = features.times(self.factors)
        sum_of_squares = features.squared().times(
            (self.factors**2).sum(axis=1, keepdims=True)
        )[:, 0]
        interactions = ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2
        return (
            self.bias + features.times(self.weights)[:, 0] + interactions,
            factor_sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine with its feature scaling and `metadata` column names."""

    machine: FactorizationMachine
    means: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...] = ()

    def inputs(self, hashed_features: SparseRows, statistics: np.ndarray) -> SparseRows:
        """Append the standardised statistics to the hashed features, clipping outliers."""
        scaled = ((statistics - self.means) / self.spreads).clip(-8, 8)
        return hashed_features.extended(
            np.arange(_STATISTICS_OFFSET, _NUM_FEATURES), scaled
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = (),
    *,
    max_examples: int = 16000,
    rank: int = 8,
) -> QualityModel:
    """Train a model on at most `max_examples` documents labelled 0 or 1 in `labels(doc_id, quality)`.

    Documents are sampled by id hash. The `metadata_columns` of `docs` are used as categorical
    features, with null as its own category. Other label values and null ids are ignored, and
    multiple labels for a document are averaged. With no examples, the model always predicts 0.5.
    """
    valid_labels = labels.filter(F.col("quality").cast("int").isin(0, 1))
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    targets = valid_labels.agg(F.avg(F.col("quality").cast("int")).alias("label"))
    sample = targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    with_metadata = docs.select(
        "doc_id", "text", _metadata_feature_indices(metadata_columns).alias("metadata")
    )
    training_docs = with_metadata.join(F.broadcast(sample), "doc_id")

    def featurize_batch(
        texts: pa.Array, metadata_indices: pa.Array
    ) -> Iterator[list[pa.Array]]:
        for hashed_features, statistics in _extract_features(texts, metadata_indices):
            offsets = _NUM_STATISTICS * np.arange(len(hashed_features) + 1)
            yield [
                *hashed_features.to_arrow(),
                arrays.as_lists(statistics.ravel(), offsets),
            ]

    schema = pa.schema(SPARSE_FIELDS | {"statistics": pa.list_(pa.float64())})
    examples = with_arrow_columns(
        training_docs, featurize_batch, schema, text_or_empty(), F.col("metadata")
    )
    examples = examples.select("doc_id", "label", *schema.names)
    fitted = fit_in_task(examples, max_examples, lambda table: _fit(table, rank))
    parameters, scaling = fitted or (
        _zero_parameters(rank),
        np.ones((2, _NUM_STATISTICS)),
    )
    return QualityModel(
        FactorizationMachine(*parameters), *scaling, tuple(metadata_columns)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability that a document is labelled 1.

    Null text is scored as an empty string, which has statistics but no word features. Rows are
    scored independently from their text (of any length) and metadata, so ids may be null or
    duplicated. Empty input produces empty output.
    """

    def score_batch(
        texts: pa.Array, metadata_indices: pa.Array
    ) -> Iterator[list[np.ndarray]]:
        for hashed_features, statistics in _extract_features(texts, metadata_indices):
            yield [
                sigmoid(
                    model.machine.log_odds(model.inputs(hashed_features, statistics))
                )
            ]

    schema = pa.schema({"score": pa.float64()})
    return with_arrow_columns(
        docs,
        score_batch,
        schema,
        text_or_empty(),
        _metadata_feature_indices(model.metadata),
    )


def _zero_parameters(rank: int) -> list[np.ndarray]:
    return [np.zeros(1), np.zeros((_NUM_FEATURES, 1)), np.zeros((_NUM_FEATURES, rank))]


def _fit(examples: pa.Table, rank: int) -> tuple:
    """Fit the model and return its parameters and the scaling for the text statistics."""
    bias, weights, factors = parameters = _zero_parameters(rank)
    machine = FactorizationMachine(bias, weights, factors)
    flat_statistics, _ = arrays.flatten_lists(examples["statistics"].combine_chunks())
    statistics = flat_statistics.reshape(-1, _NUM_STATISTICS)
    scaling = statistics.mean(axis=0), statistics.std(axis=0) + 0.01
    model = QualityModel(machine, *scaling)
    hashed_features = SparseRows.of_table(examples)
    labels = examples["label"].to_numpy()

    def compute_gradients(batch_indices: np.ndarray) -> list[np.ndarray]:
        batch = model.inputs(
            hashed_features.take(batch_indices), statistics[batch_indices]
        )
        bias_grad, weights_grad, factors_grad = machine.gradients(
            batch, labels[batch_indices]
        )
        weights_grad += _WEIGHT_PRIOR / len(labels) * weights
        factors_grad += _FACTOR_PRIOR / len(labels) * factors
        return [bias_grad, weights_grad, factors_grad]

    factors += np.random.default_rng(0).normal(0, 0.01, factors.shape)
    optimize_with_adam(parameters, compute_gradients, np.arange(len(labels)), rate=0.03)
    return parameters, scaling


def _metadata_feature_indices(column_names: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in column_names
    )
    indices = (
        WORD_FEATURES + F.pmod(value, F.lit(METADATA_FEATURES)) for value in hashes
    )
    return F.array(*indices).cast("array<int>")


def _extract_features(
    texts: pa.Array, metadata_indices: pa.Array
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield the hashed word and metadata features and the statistics for each slice of texts."""
    for row_slice in arrays.iter_slices(texts):
        words = arrays.TokenizedWords(texts[row_slice])
        hashes = words.hashes()
        feature_indices = (hashes % np.uint64(WORD_FEATURES)).astype(np.int32)
        word_features = SparseRows.of_occurrences(feature_indices, words.bounds)
        metadata = arrays.flatten_lists(metadata_indices[row_slice])[0].reshape(
            len(word_features), -1
        )
        yield word_features.extended(metadata, 1.0), _compute_text_statistics(
            words, hashes
        )


def _compute_text_statistics(
    words: arrays.TokenizedWords, hashes: np.ndarray
) -> np.ndarray:
    """Return one row of length, repetition and byte-class statistics per text."""
    word_counts = np.diff(words.bounds)
    n_words = np.maximum(word_counts, 1)
    n_bytes = np.maximum(np.diff(words.byte_bounds), 1)

    def count_duplicates(values: np.ndarray) -> np.ndarray:
        return word_counts - np.diff(arrays.distinct_in_lists(values, words.bounds)[2])

    word_lengths = words.ends - words.starts
    equals_next_word = (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
    word_stats = [
        count_duplicates(hashes),
        count_duplicates(words.gram_hashes(3)),
        arrays.list_sums(equals_next_word, words.bounds),
        arrays.list_sums(word_lengths <= 3, words.bounds),
    ]
    bin_indices = 256 * arrays.owners(words.byte_bounds) + words.data
    histograms = np.bincount(bin_indices, minlength=256 * len(word_counts)).reshape(
        -1, 256
    )
    byte_stats = [
        histograms[:, list(chars.encode())].sum(axis=1) for chars in _BYTE_CLASSES
    ]
    log_lengths = np.log1p(
        [word_counts, arrays.list_sums(word_lengths, words.bounds) / n_words]
    )
    return np.column_stack(
        [*log_lengths, *(word_stats / n_words), *(byte_stats / n_bytes)]
    )
