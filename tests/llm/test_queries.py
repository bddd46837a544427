"""Test queries on the sample tables against reference SQL, other libraries or held-out labels."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from hashlib import sha256
from statistics import mean

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartmill.llm import queries
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import records


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def token_ids(documents) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_PAIR_FILE)).encode
    return {
        n: encode(row["text"], add_special_tokens=False).ids
        for n, row in documents.items()
    }


def held_out(rows: list[dict], documents: dict[int, dict]) -> list[dict]:
    assert sorted(row["doc_id"] for row in rows) == sorted(documents)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize(
    "name",
    ["exact_copies", "jaccard_components", "substring_dedup", "top_inner_products"],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, sample_dir), sample_dir, name)


def test_token_counts_approximate_sentencepiece_encoder(spark, sample_dir, documents):
    encoder = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_FILE)
    )
    expected = sum(len(encoder.encode(row["text"])) for row in documents.values())
    actual = sum(
        row["n_tokens"] for row in records(queries.token_counts(spark, sample_dir))
    )
    assert actual == pytest.approx(expected, rel=0.05)


def test_byte_pair_round_trip(spark, sample_dir, documents, token_ids):
    packed = {n: struct.pack(f"<{len(ids)}I", *ids) for n, ids in token_ids.items()}
    expected = [
        (
            n,
            len(token_ids[n]),
            *(sha256(b).hexdigest() for b in (packed[n], row["text"].encode())),
        )
        for n, row in documents.items()
    ]
    assert_rows(queries.byte_pair_round_trip(spark, sample_dir), expected)


def test_length_batches_cover_all_tokens_with_low_padding_overhead(
    spark, sample_dir, token_ids
):
    plan = records(queries.length_batches(spark, sample_dir))
    tokens_per_doc = Counter()
    for row in plan:
        tokens_per_doc[row["doc_id"]] += row["n_tokens"]
    assert tokens_per_doc == {n: len(ids) for n, ids in token_ids.items()}
    assert sum(row["padded_length"] for row in plan) < 1.12 * tokens_per_doc.total()


def test_ring_shards_distribute_documents_evenly(spark, sample_dir, documents):
    assignments = queries.ring_shards(spark, sample_dir).toArrow()
    texts = {n: row["text"].encode() for n, row in documents.items()}
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_rows(
        assignments, expected, "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    loads = Counter(assignments["shard"].to_pylist())
    assert (
        set(loads) == set(range(24)) and max(loads.values()) - min(loads.values()) <= 1
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, documents):
    rows = held_out(records(queries.document_languages(spark, sample_dir)), documents)
    assert (
        mean(row["lang_pred"] == documents[row["doc_id"]]["lang"] for row in rows)
        >= 0.97
    )


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir, documents):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    quality_by_id = {row["doc_id"]: row["quality"] for row in labels}
    rows = held_out(records(queries.quality_scores(spark, sample_dir)), documents)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    for label in (0, 1):
        class_rows = [row for row in rows if quality_by_id.get(row["doc_id"]) == label]
        assert mean(row["predicted"] == label for row in class_rows) >= 0.85
