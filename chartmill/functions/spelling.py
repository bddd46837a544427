"""Generate join and grouping keys for fuzzy matching within an edit distance of 1.

An edit inserts, deletes or replaces one code point. A string has one key per wildcard slot: on a
character, between two characters, or at either end. Two strings share a key if and only if their
edit distance is at most 1, so they can be matched without pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_LENGTH = 64


def one_edit_keys(text: Column) -> Column:
    """Return all keys for `text`. At scale, exploding `edit_slots` for `edit_key` is faster."""
    return F.transform(edit_slots(text), lambda slot: edit_key(text, slot))


def edit_slots(text: Column) -> Column:
    """Return the zero-based wildcard slot indices of `text`."""
    return F.sequence(F.lit(0), F.length(text) * 2)


def edit_key(text: Column, slot: Column) -> Column:
    """Build the key for one slot from the wildcard position and the remaining characters."""
    prefix_len = F.shiftright(slot, 1)
    rest = F.concat(F.left(text, prefix_len), F.substr(text, slot - prefix_len + 1))
    # Hash long strings so their total key size does not grow quadratically with length.
    is_short = F.length(text) - slot % 2 < _DIGEST_LENGTH
    return F.concat_ws(
        ":", prefix_len, F.when(is_short, rest).otherwise(F.sha2(rest, 256))
    )
