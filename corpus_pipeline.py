"""Five-stage pipeline that turns raw documents into a training batch plan.

Each stage takes the Spark session, the previous stage's output, and the input directory.
All stages except the last preserve their input columns, including any extra ones, and every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.byte_pairs import count_bpe_tokens
from chartmill.llm.exact_dedup import drop_exact_duplicates
from chartmill.llm.frames import unwrap_struct, wrap_in_struct
from chartmill.llm.jaccard_join import drop_near_duplicates
from chartmill.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_id_model,
)
from chartmill.llm.packing import plan_batches
from chartmill.llm.queries import BYTE_PAIR_FILE, is_held_out, tokenizer_file
from chartmill.llm.substring_dedup import remove_duplicate_substrings
from chartmill.scratch import resolve_output_dir, scratch_space
from chartmill.sinks.tables import write_table
from chartmill.sources.extracts import read_input


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on labeled rows; a null `lang` or ID does not cause a row to be dropped.
    Without labeled rows, only texts with no letters are dropped. Duplicate rows get the same result.
    """
    model = train_language_id_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(wrap_in_struct(docs, text=F.col("text")), model)
    return unwrap_struct(
        predictions.filter((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID.

    Null and blank texts compare equal, null IDs sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows with no words or a null ID never match and are retained. Identical rows are kept once.
    """
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def cut_recurring_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span and update `n_chars` for the modified texts.

    Documents that lose all their words are dropped, including duplicate rows of 35 or more words.
    Null, empty and unaffected texts pass through unchanged, with or without an ID.
    """
    cleaned = remove_duplicate_substrings(
        wrap_in_struct(docs, doc_id=F.col("doc_id")).transform(_unnest_text), window=35
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        is_modified = F.col("n_removed") > 0
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    return unwrap_struct(
        cleaned.filter("n_removed = 0 OR n_removed < n_words").select(row.alias("row"))
    )


def batch_by_length(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all BPE tokens to batches of similar sequence length, returning one row per sequence.

    Long texts are split into several sequences. A null or empty text yields a row with no batch.
    Rows with a null or duplicate ID are batched like any other.
    """
    texts = docs.select("doc_id", "text")
    return plan_batches(count_bpe_tokens(texts, tokenizer_file(BYTE_PAIR_FILE)))


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_recurring_passages),
    ("packing", batch_by_length),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the batch plan.

    Each stage's output is written under its name in `output_dir` (scratch storage by default) and
    read back by the next stage. The texts that the plan refers to are in `substring_dedup`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _unnest_text(wrapped: DataFrame) -> DataFrame:
    """Move `text` from the `row` struct to a top-level column so that it is shuffled only once."""
    row_without_text = F.col("row").withField("text", F.lit(""))
    return wrapped.withColumns({"text": F.col("row.text"), "row": row_without_text})
