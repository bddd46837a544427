"""Test consistent hashing: load balance, ring order and limited movement when adding a shard."""

from __future__ import annotations

import bisect
import math
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chartmill.llm.sharding import HashRing, assign_shards, write_shards
from tests.comparison import sort_rows
from tests.llm.corpora import (
    make_df,
    records,
    with_conflicting_columns,
    with_edge_case_rows,
)


def count_shard_loads(assignments: list[dict]) -> Counter:
    loads = Counter(row["shard"] for row in assignments)
    expected_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in assignments) == expected_slots
    return loads


def test_balances_edge_cases_and_hot_key_without_python_udfs(spark):
    rows = with_edge_case_rows(["w " * 10**5, *"abc" * 100]) + [
        (7, f"text {n}") for n in range(200)
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(make_df(spark, rows)), 24, ties=["text"]
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    assignments = records(sharded_df)
    assert sort_rows((row["doc_id"], row["text"]) for row in assignments) == sort_rows(
        rows
    )
    assert {(row["arc"], row["row"], row["number"]) for row in assignments} == {
        ("arc", "row", "number")
    }
    loads = count_shard_loads(assignments)
    assert (
        set(loads) == set(range(24)) and max(loads.values()) - min(loads.values()) == 1
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    keys = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash")
    )
    assignments = records(assign_shards(keys, 7, slack=0.05, virtual_nodes=4))
    ring = HashRing(7, 4)
    loads = count_shard_loads(assignments)
    capacity = math.ceil(5000 * 1.05 / 7)
    assert max(loads.values()) == capacity
    for row in assignments:
        probes = (ring.owners * 2)[bisect.bisect_left(ring.points, row["hash"]) :]
        assert all(
            loads[shard] == capacity for shard in probes[: probes.index(row["shard"])]
        )


def test_adding_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    def get_assignments(keys, num_shards: int) -> dict:
        rows = records(assign_shards(keys, num_shards, "id"))
        return {row["id"]: (row["shard"], row["slot"]) for row in rows}

    before = get_assignments(spark.range(20000), 24)
    after = get_assignments(spark.range(20000), 25)
    assert sum(before[key][0] != after[key][0] for key in before) < 0.1 * len(before)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert get_assignments(other_session.range(19999, -1, -1, 5), 24) == before


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(300), 3, "id"), f"{tmp_path}/shards")
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(100))


def test_fewer_rows_than_shards(spark):
    assert assign_shards(make_df(spark, []), 24).isEmpty()
    assert set(
        count_shard_loads(records(assign_shards(spark.range(5), 24, "id"))).values()
    ) == {1}
