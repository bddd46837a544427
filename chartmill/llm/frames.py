"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.llm.memory import iter_with_shared_heap
from chartmill.operators.columns import quoted
from chartmill.scratch import new_scratch_dir, scratch_space
from chartmill.session import overridden, set_defaults
from chartmill.sinks.tables import write_table

# Limit Python worker memory: a task holds one batch of texts plus arrays several times its size.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Delete shuffle files eagerly. Otherwise Spark keeps them until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested value from a single JSON literal, parsed in the JVM."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Iterable[Sequence]],
    output_schema: pa.Schema,
    *inputs: Column,
) -> DataFrame:
    """Add the `output_schema` columns to `df` without a shuffle, sending only `inputs` to Python.

    `batch_fn` takes one Arrow array per input. For each consecutive chunk of rows, it yields one
    array per output column.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from iter_with_shared_heap(
            pa.record_batch(list(columns), output_schema.names)
            .cast(output_schema)
            .to_struct_array()
            for batch in batches
            for columns in batch_fn(*batch.flatten())
        )

    set_defaults(df.sparkSession, _BATCH_SETTINGS)
    udf = F.arrow_udf(process_batches, from_arrow_schema(output_schema))
    input_struct = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    result_col = f"_{uuid.uuid4().hex}"
    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    result_df = df.withColumn(result_col, udf.asNondeterministic()(input_struct))
    return result_df.select(
        *_quote_remaining_columns(df.columns, output_schema.names), f"{result_col}.*"
    )


def wrap_in_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and add `extra_cols`."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct created by `wrap_in_struct`, keeping `extra_cols`."""
    original_cols = _quote_remaining_columns(
        df.schema["row"].dataType.names, extra_cols
    )
    return df.select(*(f"row.{name}" for name in original_cols), *extra_cols)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize `build_df()`, then delete its intermediate shuffle files and scratch tables."""
    path = new_scratch_dir(spark, label)
    with scratch_space(spark), overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(build_df(), path)


def _quote_remaining_columns(
    names: Sequence[str], excluded: Sequence[str]
) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [quoted(name) for name in names if name.lower() not in excluded_lower]
