"""Vectorized text splitting that matches the byte-level pre-tokenizer of the tokenizers library.

A pre-token is a run of letters, digits or other symbols with an optional leading space, a run of
whitespace, or an English contraction.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from chartmill.llm import arrays

_LETTER, _DIGIT, _SIGN, _WHITE = range(4)
# Contraction suffixes that the byte-level split pattern keeps attached to their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class Pretokenizer:
    """Splits texts into pre-tokens, keeping each occurrence of a special token as one pre-token."""

    def __init__(self, special_tokens: Iterable[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = arrays.CharacterLookupTable(_classify_character)

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return all pre-tokens as a binary array, and each text's offsets into that array."""
        joined, offsets = arrays.flatten_text(texts.to_pylist())
        code_points = arrays.to_code_points(joined)
        special_spans = [
            match.span()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            for match in self._special.finditer(joined, start, end)
        ]
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[offsets] = True
        is_hard_boundary[np.array(special_spans, np.int64)] = True

        char_classes = self._kinds(code_points)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_whitespace = char_classes == _WHITE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[:-2] |= is_last_whitespace
        is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        boundaries = np.flatnonzero(is_boundary)
        data, _ = arrays.flatten_bytes(texts)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        return arrays.as_binary(
            data, byte_offsets[boundaries]
        ), boundaries.searchsorted(offsets)


def _classify_character(character: str) -> int:
    """Classify a character by probing the tokenizers library, to match its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE
