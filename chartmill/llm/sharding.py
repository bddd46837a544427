"""Assign rows to shards using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node at or after the
hash of its key. When a shard reaches capacity, rows overflow clockwise to the next node whose shard
has room (Mirrokni, Thorup and Zadimoghaddam, 2018). No shard is overloaded, and adding shards or
rows reassigns few existing rows.

Rows on the same arc, between two adjacent nodes, share a probe sequence. Allocations are therefore
computed once per arc from the row counts, and each row only needs its row number within its arc.
Rows stay in the JVM.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.frames import nested_literal, unwrap_struct, wrap_in_struct
from chartmill.llm.numbering import assign_row_numbers
from chartmill.operators.columns import quoted


class ShardAllocation(NamedTuple):
    """An assignment of an arc's row numbers `[start, end)` to a shard, starting at `first_slot`."""

    arc: int
    start: int
    end: int
    shard: int
    first_slot: int


_ALLOCATIONS_TYPE = "array<struct<arc: int, start: bigint, end: bigint, shard: int, first_slot: bigint>>"


class HashRing:
    """The virtual nodes of all shards in clockwise order. Arc `i` ends at `points[i]`."""

    def __init__(self, n_shards: int, virtual_nodes: int) -> None:
        if n_shards < 1 or virtual_nodes < 1:
            raise ValueError("A ring needs at least one shard and one point for each.")
        nodes = (
            (shard, node) for shard in range(n_shards) for node in range(virtual_nodes)
        )
        sorted_nodes = sorted(
            (_ring_position(shard, node), shard) for shard, node in nodes
        )
        self.points = [point for point, _ in sorted_nodes]
        self.owners = [shard for _, shard in sorted_nodes]

    def arc_of(self, position: Column) -> Column:
        """Find the arc containing a hash value using binary search."""
        points = nested_literal(self.points, "array<bigint>")
        steps = [2**power for power in reversed(range(len(self.points).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            is_before = F.get(points, index + step - 1) < position
            return F.when(is_before, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance) % len(self.points)

    def shares(
        self, arc_sizes: Mapping[int, int], capacities: Sequence[int]
    ) -> list[ShardAllocation]:
        """Allocate each arc's rows to shards by probing clockwise.

        All arcs advance in lockstep, so a shard takes its own rows before any overflow. Each
        allocation exhausts an arc or fills a shard, which bounds the number of allocations.
        """
        loads = [0] * len(capacities)
        pending_offsets = dict.fromkeys(sorted(arc_sizes), 0)
        allocations = []
        for hops in range(len(self.points)):
            for arc, start in list(pending_offsets.items()):
                shard = self.owners[(arc + hops) % len(self.points)]
                end = min(arc_sizes[arc], start + capacities[shard] - loads[shard])
                if end > start:
                    allocations.append(
                        ShardAllocation(arc, start, end, shard, loads[shard])
                    )
                    loads[shard] += end - start
                    pending_offsets[arc] = end
                if end == arc_sizes[arc]:
                    del pending_offsets[arc]
        return allocations


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    *,
    ties: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's zero-based `shard` and its contiguous, zero-based `slot` within the shard.

    A shard holds at most `1 + slack` times the mean row count, rounded up. With no slack, counts
    differ by at most one; with slack, fewer rows move when the data or `n_shards` changes.

    Every row is assigned, including rows with a null key, and empty input produces empty output.
    Rows with the same key start at the same ring position and overflow as usual, ordered by the
    tie-breaker columns `ties`. Keys and rows may be duplicated any number of times. `df` is scanned
    once in full and three times for the key and tie-breaker columns only.
    """
    if slack < 0:
        raise ValueError("The slack cannot be negative.")
    ring = HashRing(n_shards, virtual_nodes)
    order_columns = [F.col(f"row.{quoted(name)}") for name in (key, *ties)]
    hashed = wrap_in_struct(df, position=F.xxhash64(quoted(key)))
    hashed = hashed.withColumn("arc", ring.arc_of(F.col("position")))

    arc_sizes = dict(hashed.groupBy("arc").count().collect())
    allocations = ring.shares(
        arc_sizes, _compute_shard_capacities(sum(arc_sizes.values()), n_shards, slack)
    )
    allocations_array = nested_literal(
        [allocation._asdict() for allocation in allocations], _ALLOCATIONS_TYPE
    )
    allocations_df = df.sparkSession.range(1).select(F.inline(allocations_array))

    numbered = assign_row_numbers(hashed, "arc", order_columns, arc_sizes.values())
    assigned = numbered.join(F.broadcast(allocations_df), "arc").filter(
        "number >= start AND number < end"
    )
    return unwrap_struct(
        assigned.withColumn("slot", F.expr("first_slot + number - start")),
        "shard",
        "slot",
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to the new directory `path`, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(n_rows * (1 + slack) / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _ring_position(shard: int, node: int) -> int:
    digest = hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)
