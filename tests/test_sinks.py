"""Tests for encrypted copies and keyed table upserts."""

from __future__ import annotations

from hashlib import sha512
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from chartmill.jobs.encryption import encrypted_quarantine_rekey
from chartmill.sinks.tables import KeyedTable, write_table
from tests.comparison import assert_rows, collect_sorted_rows

# Synthetic values that a lossy encoding would change.
EDGE_CASE_ROWS_SQL = r"""VALUES
    ('confidential\nтекст 😀', 0.1D + 0.2D, TIMESTAMP_NTZ '2024-03-10 02:30:00.000001',
     DATE '0001-01-01', true, array('a', NULL)),
    ('', -1e-300D, TIMESTAMP_NTZ '9999-12-31 23:59:59', DATE '2999-01-01', false, array()),
    (NULL, NULL, NULL, NULL, NULL, NULL),
    (NULL, NULL, NULL, NULL, NULL, NULL)
    AS t(`free.text`, amount, moment, day, flag, parts)"""


def read_folder_bytes(folder: Path) -> bytes:
    return b"".join(path.read_bytes() for path in folder.rglob("*") if path.is_file())


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "awkward": spark.sql(EDGE_CASE_ROWS_SQL),
        "long": spark.range(0, 25_000, numPartitions=2),
        "empty": spark.sql(EDGE_CASE_ROWS_SQL).filter("false"),
    }


@pytest.fixture
def table(spark, tmp_path):
    df = spark.sql(
        "VALUES ('a', 1), ('a', 1), ('b', 2), ('c', 3), (NULL, 4) AS t(key, value)"
    )
    write_table(df, f"{tmp_path}/table")
    return KeyedTable(spark, f"{tmp_path}/table", ["key"])


def test_merge_keeps_latest_write_per_key(spark, table):
    table.merge(
        spark.sql("VALUES ('a', 5), (NULL, 6), ('d', 7) AS t(key, value)"),
        delete=spark.sql("VALUES ('b'), ('d') AS t(key)"),
    )
    assert_rows(table.read(), [("a", 5), ("c", 3), ("d", 7), (None, 6)])
    new_schema_df = spark.sql(
        "VALUES ('b', 8, 'x'), ('b', 8, 'x'), ('a', 9, 'y') AS t(key, value, new)"
    )
    table.merge(new_schema_df)
    changed_rows = [
        ("a", 9, "y"),
        ("b", 8, "x"),
        ("b", 8, "x"),
        ("d", 7, None),
        (None, 6, None),
    ]
    assert_rows(table.changed(), changed_rows)

    compacted = table.compact_to(f"{table.path}-compacted")

    assert_rows(pq.read_table(compacted.path), [*changed_rows, ("c", 3, None)])
    assert compacted.changed().isEmpty()


@pytest.mark.parametrize("beyond", [1, 32], ids=["consolidated", "separate"])
def test_merge_keeps_latest_write_with_large_change_set(spark, table, beyond):
    inserts_df = spark.range(20_000).selectExpr(
        "sha2(string(id), 512) AS key", "0 AS value"
    )
    table.merge(inserts_df.union(spark.sql("VALUES ('a', 5), ('d', 6), ('e', 7)")))
    table.merge(
        spark.sql(
            "VALUES ('d', 8, 'x'), ('d', 8, 'x'), (NULL, 9, 'y') AS t(key, value, new)"
        ),
        delete=spark.sql("VALUES ('b'), ('d'), ('e') AS t(key)"),
    )
    table.consolidate(beyond)

    inserted_rows = [
        (sha512(str(n).encode()).hexdigest(), 0, None) for n in range(20_000)
    ]
    other_rows = [
        ("a", 5, None),
        ("c", 3, None),
        ("d", 8, "x"),
        ("d", 8, "x"),
        (None, 9, "y"),
    ]
    assert_rows(table.read(), inserted_rows + other_rows)
    replaced_df = table.versions().filter("_change = -1")
    assert_rows(replaced_df, [("a", 1), ("a", 1), ("b", 2), (None, 4)], "key", "value")


@pytest.mark.parametrize("spelling", ["{}", "file:{}/", "{}/..", "{}/inner"])
def test_compaction_never_overwrites_its_own_input(table, spelling):
    with pytest.raises(ValueError, match="folder of its own"):
        table.compact_to(spelling.format(table.path))


def test_read_filters_to_requested_keys(spark, table):
    keys_df = spark.sql("VALUES ('a'), ('b'), ('b'), (NULL) AS t(key)")
    assert_rows(table.read(among=keys_df), [("a", 1), ("a", 1), ("b", 2), (None, 4)])
    table.merge(
        spark.sql("VALUES ('a', 5), ('d', 6) AS t(key, value)"),
        keys_df.filter("key = 'b'"),
    )
    assert_rows(table.read(among=keys_df), [("a", 5), (None, 4)])


def test_consolidation_preserves_deletes(spark, table):
    table.merge(
        spark.sql("VALUES ('a', 5) AS t(key, value)"), spark.sql("SELECT 'b' AS key")
    )
    table.merge(spark.sql("VALUES ('a', 6), ('d', 7) AS t(key, value)"))

    table.consolidate(beyond=1)
    table.merge(spark.sql("VALUES ('d', 8) AS t(key, value)"))

    assert_rows(table.read(), [("a", 6), ("c", 3), ("d", 8), (None, 4)])
    assert len({Path(path).parent for path in table.changed().inputFiles()}) == 2


def test_failed_merge_leaves_table_unchanged(spark, table):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(4).selectExpr("'a' AS key", "int(1 / (id - 3)) AS value")
        )
    assert_rows(table.read(), original_rows)
    table.merge(spark.sql("VALUES ('e', 0) AS t(key, value)"))
    assert_rows(table.read(), [*original_rows, ("e", 0)])


def test_table_remains_usable_after_failed_snapshot_overwrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.merge(spark.range(2))
    table.merge(spark.range(2, 3))
    table.publish()
    with pytest.raises(PySparkException):
        write_table(
            spark.range(1).selectExpr("bigint(raise_error('made up')) id"), table.path
        )

    assert_rows(table.read(), [(0,), (1,), (2,)])
    table.merge(spark.range(3, 4), delete=spark.range(1))
    assert_rows(table.read(), [(1,), (2,), (3,)])
