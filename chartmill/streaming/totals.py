"""Running totals that are updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.scratch import materialize
from chartmill.sinks.tables import KeyedTable


def add_to_totals(
    totals: KeyedTable, increments: DataFrame, batch_id: int, maxima: Sequence[str] = ()
) -> None:
    """Add the metrics in `increments` to the rows of `totals` with the same key.

    Columns listed in `maxima` are aggregated with max instead of sum. Each stored row records the
    `last_batch` applied to it, so retrying a batch after a failure is idempotent.
    """
    metric_columns = [name for name in increments.columns if name not in totals.key]
    agg_exprs = [
        (F.max if name in maxima else F.sum)(name).alias(name)
        for name in metric_columns
    ]
    df = increments.withColumn("last_batch", F.lit(None).cast("bigint"))
    if totals.exists():
        df = materialize(
            df.groupBy(*totals.key, "last_batch").agg(*agg_exprs), "increments"
        )
        df = df.unionByName(totals.read(among=df.select(*totals.key)))
    combined = df.groupBy(*totals.key).agg(
        *agg_exprs,
        F.expr(
            f"bool_or(last_batch IS NULL) AND nvl(max(last_batch), -1) < {batch_id} AS due"
        ),
    )
    totals.merge(
        combined.filter("due").drop("due").selectExpr("*", f"{batch_id}L AS last_batch")
    )
    totals.consolidate()
