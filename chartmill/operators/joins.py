"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.operators.columns import quoted

_MAX_PARTITIONS = 2**24

# Bloom filter size for `split_by_bloom_filter`: blocks of 64-bit words, at most 8 MB in total.
_BLOOM_FILTER_BLOCKS = 2**16
_WORDS_PER_BLOCK = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join `table` to `rows` using the join keys `on` and the optional condition `where`.

    Adaptive query execution (AQE) splits a skewed key across tasks only when both sides of the
    join come directly from a shuffle. A `table` just aggregated or joined on the same key would
    skip its shuffle and leave the skewed key in one task, so this function hides its partitioning.
    There is no broadcast hint: Spark broadcasts `table` only if it is small enough.
    """
    right_keys = {name: f"_lookup_{index}" for index, name in enumerate(on)}
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(f"{quoted(name)} {equality_op} {right_keys[name]}" for name in on)
    )
    if where is not None:
        condition &= where
    right_df = _hide_partitioning_from_planner(table.withColumnsRenamed(right_keys))
    return rows.join(right_df, condition, how).drop(*right_keys.values())


def mark_members(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    flag: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a non-null boolean column `flag` indicating whether the row's key exists in `table`.

    Duplicate keys in `table` don't cause fan-out. Null keys match only if `nulls_match` is set.
    """
    distinct_keys = (
        table.select(*map(quoted, on)).distinct().withColumn(flag, F.lit(True))
    )
    return lookup(rows, distinct_keys, on, nulls_match=nulls_match).withColumn(
        flag, F.isnotnull(flag)
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the `on` keys in `table`.

    A size-bounded Bloom filter is broadcast to avoid shuffling `rows`. Rows with equal keys,
    including nulls, go to the same output. The possible matches still need an exact join, since
    they include false positives at a rate that grows with the size of `table`.
    """
    key_cols = [quoted(name) for name in on]
    if rows.select(*key_cols).dtypes != table.select(*key_cols).dtypes:
        # Equal values of different types hash differently, so treat every row as a possible match.
        return rows, rows.filter("false")
    key_hash = f"xxhash64({', '.join(key_cols)})"
    block_index = F.expr(f"pmod(shiftright({key_hash}, 32), {_BLOOM_FILTER_BLOCKS})")
    word_index = f"int(pmod(shiftright({key_hash}, 24), {_WORDS_PER_BLOCK}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    words = (
        F.expr(f"bit_or(IF(_word = {i}, _bits, 0))") for i in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = F.broadcast(
        table.select(
            block_index.alias("_block"),
            F.expr(f"{word_index} AS _word"),
            F.expr(f"{bitmask} AS _bits"),
        )
        .groupBy("_block")
        .agg(F.array(*words).alias("_words"))
    )
    might_contain = (block_index == F.col("_block")) & F.expr(
        f"(({bitmask}) & ~_words[{word_index}]) = 0"
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def lookup_as_of(
    rows: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    as_of_date: Column,
    start_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to the `history` version of its key that is in effect on `as_of_date`.

    That is the version with the latest `start_col` on or before `as_of_date`. `history` must have
    at most one row per key and date, so the number of dates bounds both the window partition size
    and the number of periods each row is compared with.
    """
    key_window = Window.partitionBy(*on).orderBy(start_col)
    periods = history.withColumn("_until", F.lead(start_col).over(key_window))
    is_effective = (as_of_date >= F.col(start_col)) & (
        F.isnull("_until") | (as_of_date < F.col("_until"))
    )
    return lookup(rows, periods, on, how, where=is_effective).drop("_until")


def _hide_partitioning_from_planner(rows: DataFrame) -> DataFrame:
    """Apply a no-op coalesce so that the planner can't reuse the existing partitioning."""
    return rows.coalesce(_MAX_PARTITIONS)
