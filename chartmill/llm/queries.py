"""Run each corpus operator on the full tables in a directory, with production parameters.

The directory contains `documents(doc_id, text, lang, source, n_chars)`, `labels(doc_id, quality)`
and `embeddings(vec_id, embedding)` as Parquet. Unless a path is given, tokenizer files are loaded
from the directory set in the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.byte_pairs import decode, encode, count_bpe_tokens
from chartmill.llm.exact_dedup import find_exact_duplicates
from chartmill.llm.jaccard_join import find_components
from chartmill.llm.language_id import identify_languages, train_language_id_model
from chartmill.llm.packing import plan_batches
from chartmill.llm.quality import score_quality, train_quality_model
from chartmill.llm.sharding import assign_shards
from chartmill.llm.substring_dedup import remove_duplicate_substrings
from chartmill.llm.token_counts import count_tokens
from chartmill.llm.top_k_search import quantize, find_top_k_by_inner_product
from chartmill.scratch import materialize
from chartmill.sources.extracts import read_input

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the default tokenizer directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder of {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a row is in the 20% of ids held out from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def token_counts(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's unigram token count and log-probability, for sizing a corpus."""
    docs = _read_texts(spark, input_dir)
    return count_tokens(docs, model_path or tokenizer_file(PIECE_FILE)).drop("text")


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows and hash the remaining text."""
    # Skip single spaces, which are the common case and need no replacement.
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    deduplicated = remove_duplicate_substrings(_read_texts(spark, input_dir), window=35)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def ring_shards(spark: SparkSession, input_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, with its record size and checksum.

    A record is the text plus an 8-byte length. `law` names the balancing criterion: shard row
    counts differ by at most one. `grown_shard` is null because an assignment also depends on the
    other rows and cannot be predicted in advance.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = _read_texts(spark, input_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    assigned = assign_shards(
        materialize(records, "records"), shards, ties=["text_crc32", "size"]
    )
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def jaccard_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 5-word shingles."""
    return find_components(_read_texts(spark, input_dir), percent=80, shingle_words=5)


def top_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantised to 1/256."""
    vector = quantize(F.col("embedding"), 256).alias("vector")
    embeddings = read_input(spark, input_dir, "embeddings").select("vec_id", vector)
    return find_top_k_by_inner_product(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and its predicted label at a threshold of 0.3.

    Size class is the only metadata feature, to avoid biasing scores by language or source.
    """
    size_class = F.floor(F.log2(F.coalesce("n_chars", F.length("text")))).alias(
        "size_class"
    )
    docs = read_input(spark, input_dir, "documents").select(
        "doc_id", "text", size_class
    )
    labels = read_input(spark, input_dir, "labels").filter(~is_held_out())
    scored = score_quality(docs, train_quality_model(docs, labels, ["size_class"]))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on documents with a `lang` label."""
    docs = read_input(spark, input_dir, "documents")
    predictions = identify_languages(
        docs, train_language_id_model(docs.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def length_batches(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign a training batch and slot to every BPE token sequence of each document."""
    path = tokenizer_path or tokenizer_file(BYTE_PAIR_FILE)
    return plan_batches(count_bpe_tokens(_read_texts(spark, input_dir), path))


def exact_copies(
    spark: SparkSession, input_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    dedup_results = find_exact_duplicates(
        spark, f"{input_dir}/documents.parquet", state_dir
    )
    return dedup_results.drop("locator").withColumnRenamed("digest", "text_sha256")


def byte_pair_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    path = tokenizer_path or tokenizer_file(BYTE_PAIR_FILE)
    decoded = decode(
        encode(_read_texts(spark, input_dir), path, packed=True).drop("text"), path
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "documents").select("doc_id", "text")
