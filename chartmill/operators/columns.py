"""Column operators for header normalisation, schema checks, missing values and type inference."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.parsing import infer_common_type
from chartmill.functions.text import MISSING_TOKENS, WHITE_SPACE, sql_strings


class SchemaError(ValueError):
    """Raised when a table's columns don't match what a job requires."""


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_headers(df: DataFrame, table: str = "The table") -> DataFrame:
    """Trim and lowercase column names, raising `SchemaError` if the result has duplicates."""
    names = [name.strip(WHITE_SPACE).lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(
            f"{table} has clashing columns {duplicates}; it has {df.columns}."
        )
    return df if names == df.columns else df.toDF(*names)


def strip_column_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove `prefix` from each column name, unless the result collides with an existing column."""
    renames = {name: name.removeprefix(prefix) for name in df.columns}
    names = [
        name if stripped in renames else stripped for name, stripped in renames.items()
    ]
    return df if names == list(renames) else df.toDF(*names)


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "The table"
) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing the missing and available columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks the columns {missing}; it has {df.columns}.")
    return df


def resolve_column_name(
    df: DataFrame, candidates: Sequence[str], table: str = "The table"
) -> str:
    """Return the first of `candidates` that is a column of `df`, or raise `SchemaError`."""
    present = [name for name in candidates if name in df.columns]
    if not present:
        raise SchemaError(
            f"{table} needs one of {list(candidates)}; it has {df.columns}."
        )
    return present[0]


def missing_to_null(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace `tokens` in string columns and NaN in floating-point columns with null."""
    tokens_sql = sql_strings(tokens)

    def nullify_missing(name: str, dtype: str) -> str:
        if dtype == "string" and tokens:
            return f"CASE WHEN {name} NOT IN ({tokens_sql}) THEN {name} END AS {name}"
        if dtype in ("float", "double"):
            return f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        return name

    return df.selectExpr(
        *(nullify_missing(quoted(name), dtype) for name, dtype in df.dtypes)
    )


def infer_types(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Cast string columns that contain only numbers to numeric types, using one full scan.

    List ID columns in `keep` so that they remain strings and retain their leading zeros.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}.difference(
        keep
    )
    if not string_cols:
        return df
    inferred = df.select(
        *(infer_common_type(F.col(quoted(name))).alias(name) for name in string_cols)
    ).first()
    numeric_types = {
        name: inferred[name]
        for name in string_cols
        if inferred[name] in ("bigint", "double")
    }
    return df.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for name, dtype in numeric_types.items()}
    )
