"""Standardize the four source tables. Cleaning never drops rows; only validation rules do."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.parsing import (
    prevent_inlining,
    parse_number,
    parse_timestamp,
    timestamp_literal,
)
from chartmill.functions.text import clean_name, normalize_code
from chartmill.layout import CODE_COLUMN_NAMES, LABS, PATIENTS, VISITS
from chartmill.operators.columns import (
    resolve_column_name,
    missing_to_null,
    require_columns,
)
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings

# Range of a signed 64-bit nanosecond Unix timestamp, in whole seconds.
NANOSECOND_RANGE = (datetime(1677, 9, 21, 0, 12, 44), datetime(2262, 4, 11, 23, 47, 16))


def standardize_patients(
    raw_df: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean names and parse `date_of_birth`, keeping the time component for validation."""
    return missing_to_null(
        require_columns(raw_df, PATIENTS.required, PATIENTS.table)
    ).withColumns(
        {
            "first_name": clean_name(_text_column("first_name", settings)),
            "last_name": clean_name(_text_column("last_name", settings)),
            "date_of_birth": _parse_timestamp("date_of_birth", settings),
        }
    )


def standardize_visits(
    raw_df: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse `visit_date` and `billable_amount`; add the normalized ICD code as `normal_code`."""
    column_exprs = {
        "visit_date": _parse_timestamp("visit_date", settings),
        "normal_code": normalize_code(_text_column("icd_code", settings)),
    }
    if "billable_amount" in raw_df.columns:
        column_exprs["billable_amount"] = parse_number(F.col("billable_amount"))
    return missing_to_null(
        require_columns(raw_df, VISITS.required, VISITS.table)
    ).withColumns(column_exprs)


def standardize_labs(
    raw_df: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Uppercase `test_name` without trimming it. `test_value` remains a string."""
    labs_df = missing_to_null(require_columns(raw_df, LABS.required, LABS.table))
    return labs_df.withColumn("test_name", F.upper(_text_column("test_name", settings)))


def standardize_codes(
    raw_df: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve the code column and normalize it as `icd_code`. Codes are not deduplicated."""
    code_col = resolve_column_name(raw_df, CODE_COLUMN_NAMES, "The code list")
    # If another code column was chosen, rename any existing icd_code to avoid a name collision.
    renames = {
        "icd_code": "source_icd_code",
        "description": "icd_description",
        code_col: "icd_code",
    }
    codes_df = missing_to_null(raw_df).toDF(
        *(renames.get(name, name) for name in raw_df.columns)
    )
    return codes_df.withColumn(
        "icd_code", normalize_code(_text_column("icd_code", settings))
    )


def _text_column(column: str, settings: RunSettings) -> Column:
    return F.coalesce(column, F.lit("nan")) if settings.compat else F.col(column)


def _parse_timestamp(column: str, settings: RunSettings) -> Column:
    timestamp = parse_timestamp(F.col(column), settings.date_formats)
    if settings.compat:
        timestamp = F.when(
            timestamp.between(*map(timestamp_literal, NANOSECOND_RANGE)), timestamp
        )
    return prevent_inlining(timestamp)
