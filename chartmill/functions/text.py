"""Standardise free-form text: missing values, whitespace and case."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens used by spreadsheets and export tools. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def sql_strings(values: Iterable[str]) -> str:
    """Format `values` as a comma-separated list of Spark SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def null_if_missing(text: Column) -> Column:
    """Replace values in `MISSING_TOKENS` with null."""
    tokens = F.expr(f"array({sql_strings(MISSING_TOKENS)})")
    return F.when(~F.array_contains(tokens, text), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` would only remove spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters, so `o'brien-SMITH` becomes `O'Brien-Smith`."""
    # `initcap` only splits words on spaces, so insert one after each uncased character. Halving
    # every run of spaces afterwards restores the original spacing.
    spaced = F.regexp_replace(text, _UNCASED, "$0 ")
    return F.regexp_replace(F.initcap(spaced), " ( ?)", "$1")


def clean_name(text: Column | str) -> Column:
    """Trim and title-case a personal name. The result is null only for null input."""
    # An explicit null condition lets the optimiser evaluate null checks without cleaning the name.
    return F.when(F.isnotnull(text), F.coalesce(title_case(strip(text)), F.lit("")))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code or category, preserving punctuation."""
    return F.upper(strip(text))
