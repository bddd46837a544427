"""Batch token sequences by length, choosing buckets that minimize padding.

Sequences are padded to the upper bound of their bucket. Dynamic programming over the length
histogram finds the bounds that minimize total padding. Each bucket is then split into batches
that hold as many padded sequences as the token budget allows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.frames import nested_literal
from chartmill.llm.numbering import assign_row_numbers
from chartmill.scratch import materialize


class Bucket(NamedTuple):
    """Sequences up to `padded_length`, in batches of `batch_size` numbered from `first_batch`."""

    bucket: int
    padded_length: int
    sequences: int
    batch_size: int
    first_batch: int


_BUCKETS_TYPE = """array<struct<
    bucket: int, padded_length: int, sequences: bigint, batch_size: int, first_batch: bigint>>"""


def plan_batches(
    docs: DataFrame,
    *,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65536,
) -> DataFrame:
    """Assign the tokens of `docs(doc_id, n_tokens)` to batches, returning one row per sequence.

    Each document is split into sequences of `max_length` tokens plus a remainder, so nothing is
    truncated. The result has `doc_id`, the sequence's `first_token` and `n_tokens`, its `bucket`
    and `padded_length`, its `batch_id` (consecutive from 0) and its `slot` in the batch. Only the
    last batch of a bucket can be partial. Within a bucket, sequences are ordered by a hash.

    A document with a null or non-positive count gets one row with no tokens, bucket or batch. Null
    and duplicate ids get no special treatment, extra columns are ignored, and empty input returns
    no rows. Only the histogram, at most `max_length` rows, is collected to the driver.
    """
    if not (1 <= max_length <= token_budget and buckets >= 1):
        raise ValueError(
            "There must be a bucket, and the budget must hold the longest sequence."
        )
    total = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    doc_lengths = materialize(docs.select("doc_id", total.alias("total")), "lengths")
    starts = (
        f"explode(sequence(0L, greatest(total - 1, 0), {max_length}L)) AS first_token"
    )
    sequences = doc_lengths.selectExpr("*", starts).selectExpr(
        "doc_id",
        "first_token",
        f"int(least(total - first_token, {max_length})) AS n_tokens",
    )
    non_empty = sequences.filter("n_tokens > 0")

    bucket_specs = _build_buckets(
        dict(non_empty.groupBy("n_tokens").count().collect()), buckets, token_budget
    )
    bucket_array = nested_literal(
        [bucket._asdict() for bucket in bucket_specs], _BUCKETS_TYPE
    )
    best_fit = F.get(
        F.filter(
            bucket_array, lambda bucket: bucket.padded_length >= F.col("n_tokens")
        ),
        0,
    )
    bucketed = non_empty.withColumn("fit", best_fit).select(*non_empty.columns, "fit.*")
    key_cols = [F.col(name) for name in non_empty.columns]
    numbered = assign_row_numbers(
        bucketed, "bucket", key_cols, [bucket.sequences for bucket in bucket_specs]
    )
    assignments = numbered.selectExpr(
        *non_empty.columns,
        "bucket",
        "padded_length",
        "first_batch + number div batch_size AS batch_id",
        "int(number % batch_size) AS slot",
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def fill_batches(plan: DataFrame, encoded: DataFrame, pad_id: int) -> DataFrame:
    """Build the batches of a `plan` from `encoded(doc_id, token_ids)`, whose ids must be unique.

    Returns one row per batch: `batch_id` and, ordered by slot, the `doc_ids`, unpadded `lengths`
    and padded `token_ids`. Documents with a null id cannot be joined and are dropped.
    """
    assignment = F.struct(
        "batch_id", "slot", "first_token", "n_tokens", "padded_length"
    )
    by_document = plan.filter("n_tokens > 0 AND doc_id IS NOT NULL").groupBy("doc_id")
    assignments = by_document.agg(F.collect_list(assignment).alias("places"))
    joined = encoded.select("doc_id", "token_ids").join(assignments, "doc_id")
    padded = F.concat(
        F.slice("token_ids", F.col("first_token") + 1, "n_tokens"),
        F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens")),
    )
    sequence = F.struct("slot", "doc_id", "n_tokens", padded.alias("ids"))
    batches = joined.select("doc_id", "token_ids", F.inline("places")).groupBy(
        "batch_id"
    )
    return batches.agg(F.sort_array(F.collect_list(sequence)).alias("rows")).selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS token_ids",
    )


def find_optimal_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` upper bounds that minimize the padding for a length histogram."""
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    splits = [[0] * len(cum_counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        costs, split = _add_bucket(costs, lengths, cum_counts)
        splits.append(split)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = splits.pop()[end]
    return bounds[::-1]


def _add_bucket(
    costs: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Recompute `costs[j]`, the minimum padded size of the first `j` lengths, with one more bucket.

    Also returns that bucket's start index for each `j`. For a fixed start, the cost is linear in
    the bucket's bound, so keeping only the lower envelope of these lines (the convex hull trick)
    makes the pass run in linear time.
    """

    def compute_cost(start: int, end: int) -> int:
        return costs[start] + lengths[end - 1] * (cum_counts[end] - cum_counts[start])

    def is_dominated(left: int, middle: int, right: int) -> bool:
        lhs = (costs[middle] - costs[left]) * (cum_counts[right] - cum_counts[middle])
        return lhs >= (costs[right] - costs[middle]) * (
            cum_counts[middle] - cum_counts[left]
        )

    new_costs, splits, envelope = [0], [0], deque([0])
    for end in range(1, len(cum_counts)):
        while len(envelope) > 1 and compute_cost(envelope[1], end) < compute_cost(
            envelope[0], end
        ):
            envelope.popleft()
        new_costs.append(compute_cost(envelope[0], end))
        splits.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return new_costs, splits


def _build_buckets(
    histogram: Mapping[int, int], buckets: int, token_budget: int
) -> list[Bucket]:
    bucket_specs, prev_bound, first_batch = [], 0, 0
    for index, bound in enumerate(find_optimal_bounds(histogram, buckets)):
        n_sequences = sum(
            count for length, count in histogram.items() if prev_bound < length <= bound
        )
        batch_size = token_budget // bound
        bucket_specs.append(Bucket(index, bound, n_sequences, batch_size, first_batch))
        prev_bound, first_batch = (
            bound,
            first_batch + (n_sequences + batch_size - 1) // batch_size,
        )
    return bucket_specs
