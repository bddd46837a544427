"""Assign row numbers within a few very large groups without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.salting import salt_skewed_rows
from chartmill.session import get_shuffle_partitions

MAX_CELL_ROWS = 2**20
MAX_EQUAL_ROWS = 2**12


def assign_row_numbers(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[Column],
    group_sizes: Collection[int],
) -> DataFrame:
    """Add `number`, a zero-based row number per `group_col`, ordered by a hash of `key_cols`.

    The leading hash bits partition each group into cells. Cells are numbered in parallel, then
    offset by the row count of the preceding cells. `group_sizes` only controls the number of cells
    and does not affect the result. Rows with equal keys get consecutive numbers. Skewed keys with
    more than `MAX_EQUAL_ROWS` rows are salted into separate cells, which are numbered last.
    """
    target_rows = sum(group_sizes) // (8 * get_shuffle_partitions(df.sparkSession))
    rows_per_cell = max(min(target_rows, MAX_CELL_ROWS), 1)
    bits = max((max(group_sizes, default=0) // rows_per_cell).bit_length(), 1)
    salted = salt_skewed_rows(
        df, F.xxhash64(F.lit("order"), *key_cols), MAX_EQUAL_ROWS
    ).rows
    cells = salted.selectExpr(
        "*", f"IF(_salt > 0, _hash, shiftright(_hash, {64 - bits})) AS _cell"
    )

    cell_key = [group_col, "_cell", "_salt"]
    group_window = Window.partitionBy(group_col).orderBy(
        F.col("_salt") > 0, "_cell", "_salt"
    )
    preceding_rows = F.sum("count").over(group_window) - F.col("count")
    offsets = (
        cells.groupBy(*cell_key)
        .count()
        .select(*cell_key, preceding_rows.alias("_offset"))
    )
    cell_window = Window.partitionBy(*cell_key).orderBy("_hash", *key_cols)
    row_number = F.col("_offset") + F.row_number().over(cell_window) - 1
    numbered = cells.join(offsets, cell_key).withColumn("number", row_number)
    return numbered.drop("_hash", "_salt", "_cell", "_offset")
