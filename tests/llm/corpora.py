"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "po", "ri"),
    "bb": ("sch", "ung", "ein", "ver", "kei", "tz", "ü", "ge"),
    "cc": ("eau", "oi", "é", "ment", "que", "aux", "ç", "le"),
    "dd": ("по", "ст", "ва", "ни", "ко", "ть", "же", "ры"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "12345 !!! 67",
    " leading and  trailing \n\n white\tspace  ",
    "no break em\u0085next line\x1c\x1fseparators\x00nul",
    "日本語のテキスト 😀👩‍👩‍👧 é İß ǅ \U0010ffff",
    "it's I'll we've 'tis ''s 'S don't 're'd",
    "a" * 3001,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row shard slot size token tokens count number arc start end score n_tokens n_words digest "
    "locator content group component ambiguous kept_text label turn _metadata _hash _salt a.b"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the schema in `column_types`, defaulting to `doc_id` and `text`."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate and two null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without an id"), (None, None)]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as a literal value."""
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def records(rows: DataFrame) -> list[dict]:
    """Collect the DataFrame as a list of dictionaries."""
    return rows.toArrow().to_pylist()
