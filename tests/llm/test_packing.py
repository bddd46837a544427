"""Test that buckets minimise padding and batches pack each token once within the token budget."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartmill.llm.packing import fill_batches, find_optimal_bounds, plan_batches
from tests.llm.corpora import make_df, records, with_conflicting_columns

COUNTS = st.integers(1, 9) | st.just(10**15)


def padded_size(histogram: dict[int, int], bounds) -> int:
    return sum(
        count * min(b for b in bounds if b >= length)
        for length, count in histogram.items()
    )


def min_padded_size(histogram: dict[int, int], num_buckets: int) -> int:
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    return min(
        padded_size(histogram, (*inner_bounds, max_length))
        for inner_bounds in candidates
    )


@given(
    st.dictionaries(st.integers(1, 40), COUNTS, min_size=1, max_size=9),
    st.integers(1, 6),
)
def test_optimal_bounds_minimise_padding(histogram, num_buckets):
    bounds = find_optimal_bounds(histogram, num_buckets)
    assert len(bounds) <= num_buckets
    assert padded_size(histogram, bounds) == min_padded_size(histogram, num_buckets)


def test_plan_assigns_each_token_once_within_budget(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice([12, rng.randint(1, 70)])) for n in range(900)]
    rows += [
        rows[0],
        (900, 10**4),
        (901, 0),
        (902, None),
        (903, -4),
        (None, 5),
        (None, 5),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), total=pa.int64())
    )
    docs = docs.withColumn("n_tokens", F.col("total"))
    plan = records(plan_batches(docs, max_length=30, buckets=3, token_budget=100))

    assert Counter(
        (row["doc_id"], row["first_token"], row["n_tokens"]) for row in plan
    ) == Counter(
        (doc_id, offset, min(max(total or 0, 0) - offset, 30))
        for doc_id, total in rows
        for offset in range(0, max(total or 0, 1), 30)
    )
    batches = defaultdict(list)
    for row in plan:
        batches[row["batch_id"]].append(row)
    assert {row["doc_id"] for row in batches.pop(None)} == {901, 902, 903}
    assert sorted(batches) == list(range(len(batches)))
    num_partial_batches = 0
    for batch in batches.values():
        (width,) = {row["padded_length"] for row in batch}
        assert sorted(row["slot"] for row in batch) == list(range(len(batch)))
        assert len(batch) * width <= 100 and all(
            row["n_tokens"] <= width for row in batch
        )
        num_partial_batches += (len(batch) + 1) * width <= 100
    assert num_partial_batches <= 3
    histogram = Counter(row["n_tokens"] for row in plan if row["n_tokens"])
    assert sum(row["padded_length"] or 0 for row in plan) == min_padded_size(
        histogram, 3
    )


def test_filled_batches_contain_all_token_ids(spark):
    rows = [(n, n, list(range(100 * n, 101 * n))) for n in range(25)]
    types = {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
    }
    encoded = make_df(spark, rows, **types)
    plan = plan_batches(encoded, max_length=10, buckets=2, token_budget=32)
    actual = defaultdict(list)
    for batch in records(fill_batches(plan, encoded, pad_id=-1)):
        assert len({len(ids) for ids in batch["token_ids"]}) == 1
        for doc_id, length, ids in zip(
            batch["doc_ids"], batch["lengths"], batch["token_ids"]
        ):
            assert set(ids[length:]) <= {-1}
            actual[doc_id] += ids[:length]
    assert {n: sorted(ids) for n, ids in actual.items()} == {
        n: ids for n, _, ids in rows if ids
    }
