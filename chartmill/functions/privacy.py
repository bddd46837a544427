"""Pseudonymise direct identifiers, and detect and redact them in free text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_MASK = "*****"

# Word boundaries: a match must not be adjacent to a letter or digit.
_WORD_START = r"(\A|[^\p{L}\p{Nd}])"
_WORD_END = r"(?![\p{L}\p{Nd}])"


def mask_name(name: Column) -> Column:
    """Return the initial plus a fixed mask that hides the name's length, or null if empty."""
    return F.when(name != "", F.concat(F.substring(name, 1, 1), F.lit(NAME_MASK)))


def hash_id(identifier: Column) -> Column:
    """Return the SHA-256 hash of the UTF-8 encoded id as lowercase hex.

    The hash is unsalted so it can be joined across runs. Anyone who can guess an id can therefore
    confirm it: the result is pseudonymous, not anonymous.
    """
    digest = F.sha2(identifier.cast("string"), 256)
    # An explicit null condition lets the optimiser evaluate null checks without hashing.
    return F.when(identifier.isNotNull(), F.coalesce(digest, F.lit("")))


def contains_word(text: Column, term: Column) -> Column:
    """Return whether lowercase `text` contains lowercase `term` as a whole word. Never null."""
    # Check for the substring first, so the regex is compiled only for the few rows that have it.
    return F.when(
        (term != "") & text.contains(term), F.rlike(text, _whole_word_pattern(term))
    ).otherwise(False)


def redact(text: Column, terms: Sequence[Column]) -> Column:
    """Mask every case-insensitive, whole-word match of the lowercase `terms` in `text`.

    As a final safeguard, return null if any term is still present after masking.
    """

    def contains_any_term(candidate: Column) -> Column:
        return reduce(or_, (contains_word(F.lower(candidate), term) for term in terms))

    def mask_term(acc: Column, term: Column) -> Column:
        # The dotted capital I lowercases to two characters, which no regex flag handles.
        pattern = F.replace(
            _whole_word_pattern(term),
            F.lit("İ".lower()),
            F.lit(rf"\E(?:İ|{'İ'.lower()})\Q"),
        )
        return F.regexp_replace(
            acc, F.concat(F.lit("(?iu)"), pattern), f"$1{NAME_MASK}"
        )

    non_empty_terms = F.filter(F.array(*terms), lambda term: term != "")
    # Mask the longest terms first, so a term is not partially masked by a shorter one it contains.
    sorted_terms = F.array_sort(non_empty_terms, lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(
        sorted_terms,
        text,
        mask_term,
        lambda result: F.when(~contains_any_term(result), result),
    )
    return F.when(contains_any_term(text), masked).otherwise(text)


def _whole_word_pattern(term: Column) -> Column:
    """Build a whole-word regex. A lowercase `term` cannot contain the end-of-quote escape."""
    return F.concat(F.lit(rf"{_WORD_START}\Q"), term, F.lit(rf"\E{_WORD_END}"))
