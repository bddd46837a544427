"""Skew-resistant window calculations that avoid sorting all of a key's rows in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def add_lookback_column(
    df: DataFrame,
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    depth: int = 1,
) -> DataFrame:
    """Add `output_col` using `window_fn`, which may read at most `depth` preceding rows per key.

    The result matches a single window partitioned by `keys` and ordered by `order`. `block` must
    be a coarse, non-null value that never decreases along `order`, such as a timestamp's date.
    Each block is evaluated separately, which is correct for all but its first `depth` rows. Those
    are recomputed in a second window that includes the last `depth` rows of the key's other
    blocks, so that window holds at most `2 * depth` rows per block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(*order)
    per_block_df = df.withColumn("_block", block).withColumns(
        {
            "_local": window_fn(block_window),
            "_at_head": F.lag("_block", depth).over(block_window).isNull(),
            "_at_tail": F.lead("_block", depth).over(block_window).isNull(),
        }
    )
    return (
        per_block_df.withColumn(
            "_inner_block", F.expr("IF(_at_head OR _at_tail, NULL, _block)")
        )
        .withColumn(
            output_col,
            F.when(F.col("_at_head"), window_fn(boundary_window)).otherwise(
                F.col("_local")
            ),
        )
        .drop("_block", "_inner_block", "_local", "_at_head", "_at_tail")
    )
