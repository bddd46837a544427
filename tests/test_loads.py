"""Tests that stored tables match a full refresh of all received rows after each incremental load."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from chartmill.maintenance import loads
from chartmill.maintenance.loads import LOAD_STARTS, incremental_batch_run
from chartmill.operators.joins import lookup
from tests.comparison import assert_rows
from tests.folders import make_arrow_table, lab, visit, write_input_tables
from tests.hostile import FuzzTableGenerator

ARRIVALS = [datetime(2024, 1, 1), *LOAD_STARTS]


@pytest.fixture(scope="module")
def so_far(tmp_path_factory) -> list[str]:
    """Assign rows to loads at random and return a cumulative input directory for each load."""
    rng = random.Random(1)
    tables = FuzzTableGenerator(seed=7).all()
    rows_by_table = {
        name: [
            row | {"received_at": rng.choice(ARRIVALS)}
            for row in make_arrow_table(name, tables[name]).to_pylist()
        ]
        for name in ("raw_visits", "raw_labs")
    }

    def write_snapshot(cutoff: datetime) -> str:
        snapshot = {
            name: [r for r in rows_by_table[name] if r["received_at"] <= cutoff]
            for name in rows_by_table
        }
        return write_input_tables(tmp_path_factory.mktemp("in"), **tables | snapshot)

    return list(map(write_snapshot, ARRIVALS))


def test_incremental_load_compares_only_affected_visits(spark, tmp_path, monkeypatch):
    first_load_at, second_load_at = ARRIVALS[:2]
    arrivals = [
        (f"V{n}", first_load_at if n < 500 else second_load_at) for n in range(1000)
    ]
    input_dir = write_input_tables(
        tmp_path,
        raw_visits=[
            visit(visit_id, received_at=ts)
            for visit_id, ts in [*arrivals, ("V1", second_load_at)]
        ],
        raw_labs=[lab(visit_id, received_at=ts) for visit_id, ts in arrivals],
        raw_icd=[("I10",)],
    )
    join_input_counts = []

    def lookup_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(loads, "lookup", lookup_spy)
    history_df = incremental_batch_run(spark, input_dir, load_starts=[second_load_at])

    fact_history_df = history_df.filter("load_no = 2 AND table_name LIKE 'fact%'")
    assert_rows(
        fact_history_df, [(2, "fact_visit", 999, 500, 1), (2, "fact_lab", 999, 500, 1)]
    )
    assert max(join_input_counts) < 10
