"""Profile the raw extracts before any validation rules are applied."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import parse_number, parse_timestamp
from chartmill.functions.text import normalize_code, null_if_missing, sql_strings, strip
from chartmill.layout import LABS, PATIENTS, VISITS
from chartmill.operators.columns import missing_to_null, quoted
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.sources.extracts import Extracts, read_extracts

# Maps each entity to its record ID column and the expected types of its non-string columns.
TYPED_COLUMNS = {
    PATIENTS: ("patient_id", {"date_of_birth": "date"}),
    VISITS: (
        "visit_id",
        {"visit_date": "date", "follow_up_date": "date", "billable_amount": "number"},
    ),
}
KEY_COLUMNS = {
    VISITS: ("patient_id", "provider_id", "icd_code"),
    LABS: ("visit_id", "test_name"),
}

# With this many counters, a sketch's count error is below 0.05% of the column's rows.
_SKETCH_COUNTERS = 6000
# Pre-merge task sketches in groups of this size, so no single task merges them for a whole table.
_SKETCHES_PER_MERGE = 1000


def datatype_check(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return non-missing values that cleaning sets to null because they cannot be parsed.

    Dates and amounts are checked in all rows, valid or not. Raw values are reported so that a
    site can see what to correct.
    """
    raw_value = F.col("raw_value")
    is_unparsable = F.when(
        F.col("expected_type") == "date",
        parse_timestamp(raw_value, settings.date_formats).isNull(),
    ).otherwise(parse_number(raw_value).isNull())
    return _unpivot_typed_columns(read_extracts(spark, input_dir)).filter(is_unparsable)


def date_format_profile(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the value patterns in each date column to find formats missing from the settings.

    `shape` replaces each digit with 9 and each run of letters with `a`, as in `99 a 9999`. A
    pattern with no `parsed_rows` needs a new date format; a partly parsed one has invalid dates.
    """
    raw_value = F.col("raw_value")
    shape = F.regexp_replace(
        F.translate(raw_value, "012345678", "9" * 9), r"\p{L}+", "a"
    )
    return (
        _unpivot_typed_columns(read_extracts(spark, input_dir))
        .filter("expected_type = 'date'")
        .groupBy("entity", "column_name", shape.alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(parse_timestamp(raw_value, settings.date_formats)).alias(
                "parsed_rows"
            ),
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return exact counts of null, placeholder, padded and distinct values per string column.

    Rows are grouped by value first, so each distinct value is evaluated only once.
    """
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    value_counts_df = _cells(rows, string_cols).groupBy("column_name", "value").count()
    # Seed each column with a zero-count null, so an empty table still yields one row per column.
    seed_df = rows.sparkSession.sql(
        f"SELECT explode(array({sql_strings(string_cols)})), NULL, 0L"
    )
    present = F.col("present")
    is_padded = strip(present) != present
    normalized_stats_df = (
        value_counts_df.union(seed_df)
        .withColumn("present", null_if_missing(F.col("value")))
        .groupBy("column_name", normalize_code(present).alias("normalised"))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            F.expr(
                "sum(IF(value IS NOT NULL AND present IS NULL, count, 0)) AS token_rows"
            ),
            F.sum(F.when(is_padded, F.col("count")).otherwise(0)).alias("padded_rows"),
            F.expr("count(present) AS distinct_values"),
            F.expr("max(length(present)) AS max_length"),
        )
    )
    sum_cols = (
        "row_count",
        "null_rows",
        "token_rows",
        "padded_rows",
        "distinct_values",
    )
    return normalized_stats_df.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.count("normalised").alias("distinct_normalised"),
        F.max("max_length").alias("max_length"),
    )


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every string column of the patient, visit and lab extracts.

    When onboarding a source, check its placeholder count (`token_rows`) and the gap between
    `distinct_values` and `distinct_normalised`, which indicates values that differ only in case
    or padding.
    """
    extracts = read_extracts(spark, input_dir)
    profile_dfs = (
        profile_columns(extracts.table(entity)).selectExpr(
            f"'{entity.table}' AS table_name", "*"
        )
        for entity in (PATIENTS, VISITS, LABS)
    )
    return reduce(DataFrame.union, profile_dfs)


def frequent_keys(
    spark: SparkSession, input_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find hot keys, such as placeholder IDs, that make up about `min_share` or more of a column.

    Builds a frequent-items sketch per column in one pass, so the keys are never shuffled. By
    default, every value with a share of 1% or more is reported, and none below 0.5%.
    """
    extracts = read_extracts(spark, input_dir)
    unpivoted_dfs = (
        _cells(missing_to_null(extracts.table(entity)), key_cols).selectExpr(
            f"'{entity.table}' AS table_name", "*"
        )
        for entity, key_cols in KEY_COLUMNS.items()
    )
    top_k = int(1 / min_share) + 1
    num_counters = max(_SKETCH_COUNTERS, 10 * top_k)
    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .filter("value IS NOT NULL")
        .withColumn("part", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"))
        .groupBy("table_name", "column_name", "part")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k}) AS top"),
            F.expr("sum(n) AS present_rows"),
        )
        .selectExpr(
            "table_name",
            "column_name",
            "inline(top) AS (key_value, approx_rows)",
            "present_rows",
        )
        .filter(F.col("approx_rows") >= F.col("present_rows") * min_share)
    )


def _unpivot_typed_columns(extracts: Extracts) -> DataFrame:
    """Unpivot the columns in `TYPED_COLUMNS` to one row per non-missing value."""
    unpivoted_dfs = []
    for entity, (id_col, expected_types) in TYPED_COLUMNS.items():
        df = missing_to_null(extracts.table(entity))
        structs_sql = ", ".join(
            f"struct('{name}' AS column_name, '{dtype}' AS expected_type, {name} AS raw_value)"
            for name, dtype in expected_types.items()
            if name in df.columns
        )
        id_exprs = (f"'{entity.name}' AS entity", f"{id_col} AS record_id")
        unpivoted_dfs.append(df.selectExpr(*id_exprs, f"inline(array({structs_sql}))"))
    return reduce(DataFrame.union, unpivoted_dfs).filter("raw_value IS NOT NULL")


def _cells(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the columns in `names` to (`column_name`, `value`) rows."""
    return rows.unpivot([], [quoted(name) for name in names], "column_name", "value")
