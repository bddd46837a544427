"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.operators.joins import lookup
from chartmill.scratch import materialize


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute the exact median of `value_col` per group, ignoring nulls.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in `median` holds all of a group's distinct values in one task. This function
    first bounds the median with approximate percentiles, then aggregates values outside the bounds
    into one count per side, so only about `6 / accuracy` of each group is sorted. `accuracy`
    affects performance only, not the result. `df` is scanned twice.
    """
    values_df = df.select(*keys, F.col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    margin = 2 / accuracy
    bounds_df = values_df.groupBy(*keys).agg(
        F.percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    # Materialize so Spark knows the size of the bounds and can broadcast them if they are small.
    bounds_df = materialize(bounds_df, "brackets")
    side = F.expr(
        "CASE WHEN _value < _bracket[0] THEN -1 WHEN _value > _bracket[1] THEN 1 END"
    )
    # Keep each side's value closest to the bounds, since in a small group it may be a middle value.
    value_counts_df = (
        lookup(values_df, bounds_df, keys, "inner", nulls_match=True)
        .groupBy(*keys, side.alias("_side"), F.when(side.isNull(), F.col("_value")))
        .agg(
            F.count("*").alias("_rows"),
            F.expr("IF(_side = -1, max(_value), min(_value))").alias("_step"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_df = value_counts_df.withColumns(
        {
            "_through": F.sum("_rows").over(group_window.orderBy("_step")),
            "_total": F.sum("_rows").over(group_window),
        }
    )
    middle_df = cumulative_df.filter(
        "2 * _through >= _total AND 2 * (_through - _rows) <= _total"
    )
    return middle_df.groupBy(*keys).agg(F.avg("_step").alias(output_col))
