"""Parse dates, numbers and CSV records. Malformed input returns null instead of raising."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.functions.text import null_if_empty

DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy")
# The default formats, followed by unpadded, day-first and month-name formats.
SITE_DATE_FORMATS = (
    *DATE_FORMATS,
    "yyyy-M-d",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
    "dd MMM yyyy",
)
INTEGER_PATTERN = r"\A-?[0-9]{1,15}\z"
NUMBER_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]{1,15})?\z"

# Ordered narrowest to widest. A column's inferred type is the widest that any value requires.
TEXT_TYPES = ("empty", "bigint", "double", "string")

# Supported date format fields, and the field combinations that form a valid time of day.
_DATE_FIELD_PATTERN = "yyyy|M{1,4}|dd?|HH?|hh?|mm?|ss?|S{1,6}|a"
_VALID_TIME_FIELD_SETS = [
    set(letters)
    for letters in ("", "H", "Hm", "Hms", "HmsS", "ha", "hma", "hmsa", "hmsSa")
]
_QUOTED_LITERAL_PATTERN = "'[^']*'"

# Fixed-width fields, mapped to the separator that precedes each in ISO format.
_ISO_FIELDS = {
    "yyyy": "",
    "MM": "-",
    "dd": "-",
    "HH": " ",
    "mm": ":",
    "ss": ":",
    "SSSSSS": ".",
}
_ISO_FORMAT = "".join(separator + field for field, separator in _ISO_FIELDS.items())

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so downstream filters do not recompute it.

    Predicate pushdown inlines a plain expression into each filter, but a generator runs only once.
    """
    return F.explode(F.array(expr))


def timestamp_literal(moment: datetime) -> Column:
    """Return `moment` as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat(' ')}'")


def parse_timestamp(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse `text` as a TIMESTAMP_NTZ using the first matching format in `formats`.

    The entire string must match and be a valid date and time in the years 1 to 9999.
    """
    validate_date_formats(formats)
    return F.coalesce(*(_parse_with_format(text, fmt) for fmt in formats))


def validate_date_formats(formats: Sequence[str]) -> None:
    """Raise `ValueError` if `formats` is empty or contains an unsupported date format.

    A format is a Spark datetime pattern with `yyyy`, a month (`M` to `MMMM`, with English names),
    a day (`d` or `dd`), and an optional time of day. `T` and single-quoted text are literals.
    """
    if not formats:
        raise ValueError("At least one date format is needed.")
    for fmt in formats:
        without_literals = re.sub(f"{_QUOTED_LITERAL_PATTERN}|T", " ", fmt)
        fields = [
            match[0]
            for match in re.finditer(r"([A-Za-z'\[\]{}#])\1*", without_literals)
        ]
        letters = "".join(sorted(field[0] for field in fields))
        if not set("yMd") <= set(letters):
            raise ValueError(
                f"A date format needs yyyy, MM and dd, padded or not: {fmt!r}"
            )
        time_letters = re.sub("[yMd]", "", letters)
        all_supported = all(
            re.fullmatch(_DATE_FIELD_PATTERN, field) for field in fields
        )
        if (
            not all_supported
            or len(set(letters)) < len(letters)
            or set(time_letters) not in _VALID_TIME_FIELD_SETS
        ):
            raise ValueError(
                f"The date format {fmt!r} has unknown, repeated or stray fields."
            )


def parse_number(text: Column) -> Column:
    """Parse a plain decimal as a double. Currency symbols, units or padding produce null."""
    return F.when(text.rlike(NUMBER_PATTERN), text).cast("double")


def infer_common_type(text: Column) -> Column:
    """Aggregate to the narrowest of `TEXT_TYPES` that fits every value. Nulls fit any type."""
    type_index = (
        F.when(text.isNull(), TEXT_TYPES.index("empty"))
        .when(text.rlike(INTEGER_PATTERN), TEXT_TYPES.index("bigint"))
        .when(text.rlike(NUMBER_PATTERN), TEXT_TYPES.index("double"))
        .otherwise(TEXT_TYPES.index("string"))
    )
    return F.get(F.lit(list(TEXT_TYPES)), F.max(type_index))


def split_csv(line: Column) -> Column:
    """Split an RFC 4180 record into an array of values, converting empty fields to null.

    Unlike `from_csv`, this needs no schema, so the field count can vary by row. Parsing is
    strict: a line that violates the quoting rules returns null.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    return F.when(is_well_formed, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Parse `text` with `fmt`. Fixed-width numeric formats use a faster ISO rewrite and cast."""
    remainder = re.sub("|".join(_ISO_FIELDS), "", fmt.replace("MMM", "b"))
    if not re.search("[A-SU-Za-z']", remainder):
        return _as_iso_text(text, fmt).try_cast("timestamp_ntz")
    pattern = re.sub(
        f"({_QUOTED_LITERAL_PATTERN})|T", lambda match: match[1] or "'T'", fmt
    )
    # Spark's parser accepts any number of digits in an unpadded field and is slow to reject input.
    prefiltered = F.when(text.rlike(_format_to_regex(pattern)), text)
    # Parse as UTC to avoid daylight saving gaps in the session time zone.
    utc_timestamp = F.try_to_timestamp(
        F.concat(prefiltered, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    epoch = timestamp_literal(datetime(1970, 1, 1))
    ntz_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(utc_timestamp), epoch)
    return F.when(F.year(ntz_timestamp).between(1, 9999), ntz_timestamp)


def _format_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that matches its digits, letters and literals."""

    def token_to_regex(piece: str) -> str:
        if not re.fullmatch(_DATE_FIELD_PATTERN, piece):
            return re.escape(piece.strip("'") or "'")
        if piece in ("MMM", "MMMM", "a"):
            return "[A-Za-z]+"
        if piece.startswith("S"):
            return rf"\d{{1,{len(piece)}}}"
        return r"\d\d?" if len(piece) == 1 else r"\d" * len(piece)

    tokens = re.findall(
        f"{_QUOTED_LITERAL_PATTERN}|{_DATE_FIELD_PATTERN}|.", pattern, re.DOTALL
    )
    return rf"\A(?i){''.join(map(token_to_regex, tokens))}\z"


def _as_iso_text(text: Column, fmt: str) -> Column:
    """Rewrite `text` in ISO format if it matches `fmt`; otherwise return null."""
    tokens = re.split(f"({'|'.join(_ISO_FIELDS)})", fmt)
    matches_format = text.rlike(
        r"\A" + "".join(map(_format_token_to_regex, tokens)) + r"\z"
    )
    if _ISO_FORMAT.startswith(fmt.replace("T", " ")):
        return F.when(matches_format, text)
    capture_pattern = "".join(
        f"(?<{token}>.{{{len(token)}}})" if token in _ISO_FIELDS else re.escape(token)
        for token in tokens
    )
    iso = "".join(
        f"{sep}${{{field}}}" for field, sep in _ISO_FIELDS.items() if field in tokens
    )
    return F.when(matches_format, F.regexp_replace(text, capture_pattern, iso))


def _format_token_to_regex(piece: str) -> str:
    if piece not in _ISO_FIELDS:
        return re.escape(piece)
    year_zero_guard = "(?!0000)" if piece == "yyyy" else ""
    return year_zero_guard + r"\d" * len(piece)
