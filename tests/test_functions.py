"""Tests for column functions, using Python's string handling as the reference where applicable."""

from __future__ import annotations

import hashlib
from datetime import datetime
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartmill.functions.parsing import parse_number, parse_timestamp, split_csv
from chartmill.functions.privacy import hash_id, mask_name
from chartmill.functions.spelling import one_edit_keys
from chartmill.functions.text import (
    MISSING_TOKENS,
    clean_name,
    normalize_code,
    null_if_missing,
    sql_strings,
    strip,
)
from tests.by_hand import edit_distance, split_record

hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def text_list_strategy(alphabet: str):
    return st.lists(st.text(alphabet, max_size=12), min_size=20, max_size=60)


def evaluate(spark, column_fn, texts) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases)))) == cases


@hypothesis_settings
@given(text_list_strategy("aZéŁßǆǅﬁİяЩテ𐐨😀1 \t\xa0'’-."))
def test_name_and_code_normalization_matches_python(spark, texts):
    assert evaluate(spark, clean_name, texts) == [
        text.strip().title() for text in texts
    ]
    assert evaluate(spark, normalize_code, texts) == [
        text.strip().upper() for text in texts
    ]


def test_clean_name_returns_null_only_for_null_input(spark):
    assert_cases(
        spark, clean_name, {None: None, " ": "", " o'vael-TORM  jr": "O'Vael-Torm  Jr"}
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    stripped = evaluate(spark, strip, [f"{char}x{char}" for char in characters])
    removed = {char for char, result in zip(characters, stripped) if result == "x"}
    # Python treats the four ASCII separator characters as whitespace, but Unicode does not.
    assert removed == {char for char in characters if char.isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )


def test_missing_tokens_match_exactly(spark):
    near_misses = {text: text for text in ("Na", " NA", " ", "none", "0")}
    assert_cases(spark, null_if_missing, dict.fromkeys(MISSING_TOKENS) | near_misses)


def test_sql_strings_escapes_quotes_and_backslashes(spark):
    texts = ["it's", "back\\slash", "\\'", "\\n"]
    assert list(spark.sql(f"SELECT {sql_strings(texts)}").first()) == texts


def test_parse_timestamp_supports_default_formats(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "02/29/2024": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert_cases(spark, parse_timestamp, cases)


def test_parse_timestamp_returns_null_for_invalid_or_malformed_input(spark):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "01/01/0000",
        "31/12/2019",
        "2024-01-05 23:59:60",
    ]
    malformed = [
        "2024",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T10:00:00",
        None,
    ]
    assert_cases(
        spark, parse_timestamp, dict.fromkeys([*invalid, *malformed, "٢٠٢٤-٠١-٠٥"])
    )


def test_parse_timestamp_supports_custom_formats(spark):
    cases = {
        "05.01.2024 09:30": datetime(2024, 1, 5, 9, 30),
        "20240105": datetime(2024, 1, 5),
        "05x01x2024 09:30": None,
        "2024-01-05": None,
    }
    assert_cases(
        spark,
        lambda text: parse_timestamp(text, ["dd.MM.yyyy HH:mm", "yyyyMMdd"]),
        cases,
    )
    with pytest.raises(ValueError, match="needs yyyy, MM and dd"):
        parse_timestamp(F.col("text"), ["MM/yyyy"])


def test_unpadded_dates_and_month_names_use_first_matching_format(spark):
    formats = [
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "M/d/yyyy",
        "dd MMM yyyy",
        "MMMM d, yyyy h:mm a",
    ]
    cases = {
        "1/5/2024": datetime(2024, 1, 5),
        "02/03/2024": datetime(2024, 2, 3),
        "31/12/2019": datetime(2019, 12, 31),
        "05 jAN 0001": datetime(1, 1, 5),
        "March 10, 2024 2:30 AM": datetime(2024, 3, 10, 2, 30),
    }
    invalid = ["2/30/2024", "1/5/24", "1/5/2024 ", "05 Jan 0000", "05 Foo 2024", None]
    invalid += ["001/5/2024", "1/5/+2024", "1/5/02024", "5 Jan 2024", "05 ſep 2024"]
    assert_cases(
        spark,
        lambda text: parse_timestamp(text, formats),
        cases | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    "layout", ["d/M/yy", "yyyy-mm-dd", "yyyy-MM-dd Q", "yyyy-MM-dd hh:mm"]
)
def test_parse_timestamp_rejects_unsupported_formats(spark, layout):
    with pytest.raises(ValueError, match="date format"):
        parse_timestamp(F.col("text"), [layout])


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid = ["$12.00", "12,00", "1e3", " 5", "5\n", ".5", "5.", "+5", "1" * 16, "NaN"]
    assert_cases(
        spark, parse_number, {"-0012.50": -12.5, "7": 7.0} | dict.fromkeys(invalid)
    )


@hypothesis_settings
@given(text_list_strategy('aé😀 ,,,""\n\\'))
def test_split_csv_matches_reference_parser(spark, lines):
    assert evaluate(spark, split_csv, lines) == [split_record(line) for line in lines]


def test_split_csv_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 50_000 + '",b', "x," * 50_000, '"' + "a" * 100_000]
    assert evaluate(spark, split_csv, lines) == [split_record(line) for line in lines]


def test_mask_name_preserves_first_code_point(spark):
    assert_cases(
        spark, mask_name, {"Alice": "A*****", "😀x": "😀*****", "": None, None: None}
    )


def test_hash_id_returns_sha256_of_unmodified_input(spark):
    ids = ["P1", "P1 ", "007", "é"]
    assert_cases(
        spark,
        hash_id,
        {text: hashlib.sha256(text.encode()).hexdigest() for text in ids},
    )


@pytest.mark.parametrize("stem", ["", "x" * 62])
def test_strings_share_blocking_key_iff_edit_distance_is_one(spark, stem):
    texts = [
        stem + "".join(suffix)
        for length in range(5)
        for suffix in product("1:😀", repeat=length)
    ]
    keys_by_text = dict(zip(texts, map(set, evaluate(spark, one_edit_keys, texts))))
    for a, b in combinations(texts, 2):
        distance = edit_distance(a.removeprefix(stem), b.removeprefix(stem))
        assert bool(keys_by_text[a] & keys_by_text[b]) == (distance == 1), (a, b)
