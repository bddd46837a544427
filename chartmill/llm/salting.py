"""Salt heavily duplicated rows to mitigate skew that hash partitioning alone cannot resolve."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.joins import lookup
from chartmill.scratch import materialize


class SaltedRows(NamedTuple):
    """All input `rows` with `_hash` and `_salt` columns added, and their total `weight`."""

    rows: DataFrame
    weight: int


def salt_skewed_rows(
    df: DataFrame, row_hash: Column, target_weight: int, weight: Column | None = None
) -> SaltedRows:
    """Split each `row_hash` group into buckets of about `target_weight` (a row count by default).

    The salt is 0 for groups that fit in one bucket and starts at 1 otherwise. Salted rows are
    materialised so that bucket assignments stay stable across later passes and task retries.
    """
    hashed = df.withColumns({"_hash": row_hash, "_salt": F.lit(0).cast("bigint")})
    group_weight = F.count("*") if weight is None else F.sum(weight)
    n_buckets = F.least(F.count("*"), F.ceil(group_weight / target_weight))
    key_stats = hashed.groupBy("_hash").agg(
        group_weight.alias("weight"), n_buckets.alias("_parts")
    )
    total_weight, n_hot_keys = key_stats.selectExpr(
        "nvl(sum(weight), 0)", "count_if(_parts > 1)"
    ).first()
    if not n_hot_keys:
        return SaltedRows(hashed, total_weight)

    hot_keys = materialize(key_stats.filter("_parts > 1").drop("weight"), "heavy")
    salt = 1 + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("_parts"))
    salted = (
        lookup(hashed, hot_keys, ["_hash"], "inner")
        .withColumn("_salt", salt)
        .drop("_parts")
    )
    unsalted = lookup(hashed, hot_keys, ["_hash"], "left_anti")
    return SaltedRows(unsalted.union(materialize(salted, "salted")), total_weight)
