"""Count tokens under a unigram model, sharing computation across common prefixes.

Text is split into pre-tokens only at boundaries that no vocabulary piece can span, so splitting
does not affect the segmentation. Each task builds a trie of the distinct pre-tokens in a batch. A
node's Viterbi score, the log-probability of the best segmentation of its prefix, is derived from
its ancestors' scores and computed once for all pre-tokens below it. A pre-token's terminal node
holds its token count, and a text's count is the sum over its pre-tokens. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from chartmill.llm import arrays
from chartmill.llm.arrays import CODE_POINTS
from chartmill.llm.frames import with_arrow_columns, text_or_empty

# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
# Bytes of text processed per trie.
TRIE_BYTES = 2**22

_COUNTS_SCHEMA = pa.schema({"n_tokens": pa.int64(), "log_probability": pa.float64()})
_DEAD, _ROOT = 0, 1
_PAIR_BITS = 10


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens` and `log_probability` for the best segmentation of each full `text`.

    `model_path` is a SentencePiece model file; see `get_piece_scores`. Null or empty text has no
    tokens. Ties between segmentations are broken in favour of the shorter last piece. Rows are
    processed independently, so ids may be null or duplicated. Empty input produces empty output.
    """
    processor = SentencePieceProcessor(model_file=model_path)
    byte_fallback = any(map(processor.is_byte, range(len(processor))))
    model = UnigramModel(get_piece_scores(processor), byte_fallback)

    def count_batch_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_slice in arrays.iter_slices(texts, TRIE_BYTES):
            yield model.measure(
                [processor.normalize(text) for text in texts[row_slice].to_pylist()]
            )

    return with_arrow_columns(docs, count_batch_tokens, _COUNTS_SCHEMA, text_or_empty())


def get_piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece, excluding special pieces.

    Unigram models store these directly. BPE models store integer merge ranks, which are converted
    to probabilities using Zipf's law; the resulting token counts approximate the true BPE counts.
    """
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    piece_ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([processor.get_score(i) for i in piece_ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(map(processor.id_to_piece, piece_ids), scores.tolist()))


class UnigramModel:
    """A vocabulary of pieces with log-probabilities, and a matcher with one state per piece prefix.

    An out-of-vocabulary character counts as one token, or as one token per UTF-8 byte when
    `spells_bytes` enables byte fallback.
    """

    def __init__(self, scores: Mapping[str, float], spells_bytes: bool) -> None:
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        state_by_prefix = {
            prefix: state for state, prefix in enumerate(prefixes, _ROOT)
        }
        transitions = sorted(
            (
                state_by_prefix[prefix[:-1]] * CODE_POINTS + ord(prefix[-1]),
                state_by_prefix[prefix],
            )
            for prefix in prefixes[1:]
        )
        self._moves, self._targets = np.array(transitions).T.copy()
        self._scores = np.array(
            [-np.inf, *(scores.get(prefix, -np.inf) for prefix in prefixes)]
        )
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._spells_bytes = spells_bytes
        pairs = arrays.to_code_points(
            "".join(prefix[-2:] for prefix in prefixes if len(prefix) > 1)
        )
        self._spanned_pairs = np.unique(_pair_keys(pairs)[::2])

    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log-probability of each normalised text."""
        flat_text, text_offsets = arrays.flatten_text(texts)
        code_points = arrays.to_code_points(flat_text)
        can_split = np.ones(4**_PAIR_BITS, bool)
        can_split[self._spanned_pairs] = False
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = can_split[_pair_keys(code_points)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pretokens = arrays.as_binary(code_points, boundaries).dictionary_encode()
        distinct_bytes, byte_offsets = arrays.flatten_bytes(pretokens.dictionary)
        counts_and_scores = self._walk_trie(
            distinct_bytes.view(code_points.dtype), byte_offsets // code_points.itemsize
        )
        pretoken_ids = pretokens.indices.to_numpy()
        pretoken_offsets = boundaries.searchsorted(text_offsets)
        return tuple(
            arrays.list_sums(values[pretoken_ids], pretoken_offsets)
            for values in counts_and_scores
        )

    def _walk_trie(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the trie breadth-first and return each pre-token's token count and score.

        The arrays have one row per node at the current depth. Column `j` holds the Viterbi score
        and count of the ancestor `j` levels up, and the matcher state for the characters after it.
        """
        lengths = np.diff(offsets)
        final_counts = np.zeros(len(lengths), np.int64)
        final_scores = np.zeros(len(lengths))
        active = np.arange(len(lengths))
        nodes = np.zeros(len(lengths), np.int64)
        states = np.array([[_ROOT]])
        scores = np.zeros((1, 1))
        counts = np.zeros((1, 1), np.int64)
        for depth in range(lengths.max(initial=0)):
            edges = nodes * CODE_POINTS + code_points[offsets[active] + depth]
            edges, nodes = np.unique(edges, return_inverse=True)
            parents, edge_code_points = np.divmod(edges, CODE_POINTS)
            parent_rows = states[parents], scores[parents], counts[parents]
            states, scores, counts = self._step(*parent_rows, edge_code_points)

            is_terminal = lengths[active] == depth + 1
            final_counts[active[is_terminal]] = counts[nodes[is_terminal], 0]
            final_scores[active[is_terminal]] = scores[nodes[is_terminal], 0]
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]
        return final_counts, final_scores

    def _step(
        self,
        states: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
        code_points: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute child rows by advancing copies of their parent rows by one code point each."""
        is_live = states != _DEAD
        transition_keys = (states * CODE_POINTS + code_points[:, None])[is_live]
        states[is_live] = arrays.lookup_sorted(
            self._moves, self._targets, transition_keys, _DEAD
        )
        last_piece_scores = self._scores[states]
        is_unknown = np.isneginf(last_piece_scores[:, 0])
        last_piece_scores[is_unknown, 0] = self._unknown_score

        path_scores = scores + last_piece_scores
        nodes = np.arange(len(code_points))
        best_paths = path_scores.argmax(axis=1)
        token_counts = counts[nodes, best_paths] + 1
        if self._spells_bytes:
            continuation_bytes = np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            token_counts += np.where(
                is_unknown & (best_paths == 0), continuation_bytes, 0
            )
        width = np.flatnonzero(states.any(axis=0)).max(initial=-1) + 1
        return (
            np.column_stack([np.full(len(code_points), _ROOT), states[:, :width]]),
            np.column_stack([path_scores[nodes, best_paths], scores[:, :width]]),
            np.column_stack([token_counts, counts[:, :width]]),
        )


def _pair_keys(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points to a small key. A collision only skips a valid split."""
    low_bits = code_points & (2**_PAIR_BITS - 1)
    return (low_bits[:-1] << _PAIR_BITS) | low_bits[1:]
