"""Quarantine reports for data stewards: root causes, duplicate conflicts and review samples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.text import sql_strings
from chartmill.operators.columns import quoted
from chartmill.operators.joins import lookup
from chartmill.operators.rules import ERROR
from chartmill.plans import validation
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import (
    LazyStarSchema,
    StarSchema,
    has_star_schema,
    load_star_schema,
    read_star_schema,
)
from chartmill.scratch import materialize

# Key columns of each entity. Reports use the first column as the record ID.
RECORD_KEYS = {
    "patients": ("patient_id",),
    "visits": ("visit_id",),
    "labs": ("visit_id", "test_name"),
}


def orphan_visits(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return valid visits whose patient is unknown or quarantined, along with the cause.

    No standard rule checks this foreign key. The report shows source IDs, so it needs the raw
    extracts.
    """
    validated = validation.validate(spark, input_dir, settings)
    orphans_df = (
        validated.visits.kept()
        .filter("_patient_hash IS NULL")
        .select("visit_id", "patient_id")
    )
    reasons_df = _get_quarantine_reasons(LazyStarSchema(validated), "patients")
    return lookup(orphans_df, reasons_df, ["patient_id"]).selectExpr(
        "visit_id",
        "patient_id",
        "coalesce(cause, 'UNKNOWN_PATIENT') AS cause",
        "coalesce(removed_rows, 0) AS patient_rows",
    )


def orphan_lab_causes(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace orphaned lab results to the rule that rejected their visit, if it was ever received.

    Returns one row per visit ID. `lab_rows` counts the results that fixing the visit would recover.
    """
    if has_star_schema(spark, folder):
        star = read_star_schema(spark, folder)
    else:
        star = LazyStarSchema(validation.validate(spark, folder, settings).by_keys())
    orphans_df = (
        star.failures("labs", validation.ORPHAN_VISIT_ID)
        .groupBy("visit_id")
        .agg(
            F.count("*").alias("lab_rows"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return orphans_df.join(
        _get_quarantine_reasons(star, "visits"), "visit_id", "left"
    ).selectExpr(
        "visit_id",
        "coalesce(cause, 'UNKNOWN_VISIT') AS cause",
        "lab_rows",
        "coalesce(removed_rows, 0) AS visit_rows",
        "first_received_at",
    )


def compare_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's `row_count`, distinct row count (`variants`) and `differing_columns`."""
    diff_exprs = []
    for name in sorted(set(df.columns) - set(key_cols)):
        col = quoted(name)
        differs_sql = (
            f"min({col}) != max({col}) OR count({col}) BETWEEN 1 AND count(*) - 1"
        )
        diff_exprs.append(f"IF({differs_sql}, {sql_strings([name])}, NULL)")
    variants_df = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return variants_df.groupBy(*key_cols).agg(
        F.expr("sum(_copies) AS row_count"),
        F.expr("count(*) AS variants"),
        F.expr(f"array_compact(array({', '.join(diff_exprs)})) AS differing_columns"),
    )


def duplicate_key_review(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates (one variant) from conflicting rows.

    `variants` counts a key's distinct rows, ignoring `received_at`, and `differing_columns` lists
    the conflicts a data steward has to resolve.
    """
    star = load_star_schema(spark, folder, settings)
    review_dfs = []
    for entity, key_cols in RECORD_KEYS.items():
        duplicates_df = star.failures(entity, validation.DUPLICATE_RECORD).drop(
            "received_at"
        )
        review_dfs.append(
            compare_duplicates(duplicates_df, key_cols).selectExpr(
                f"'{entity}' AS entity",
                f"{key_cols[0]} AS record_id",
                "test_name" if "test_name" in key_cols else "'' AS test_name",
                "row_count",
                "variants",
                "differing_columns",
            )
        )
    return reduce(DataFrame.union, review_dfs)


def quarantine_review_sample(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    size: int = 25,
) -> DataFrame:
    """Sample up to `size` quarantined IDs per rule, in hash order for reproducibility."""
    star = load_star_schema(spark, folder, settings)
    quarantine_dfs = (
        star.table(f"{entity}_quarantine").selectExpr(
            f"'{entity}' AS entity", "quarantine_rule", f"{key_cols[0]} AS record_id"
        )
        for entity, key_cols in RECORD_KEYS.items()
    )
    rule_cols = ["entity", "quarantine_rule"]
    records_df = materialize(
        reduce(DataFrame.union, quarantine_dfs)
        .filter("record_id IS NOT NULL")
        .groupBy(*rule_cols, "record_id")
        .agg(F.count("*").alias("row_count")),
        "quarantined-ids",
    )
    # Spark pushes the row_number limit down to each task, ahead of the window's shuffle.
    row_num = F.row_number().over(
        Window.partitionBy(*rule_cols).orderBy(F.sha2("record_id", 256))
    )
    sample_df = records_df.withColumn("sample_no", row_num).filter(
        F.col("sample_no") <= size
    )
    totals_df = records_df.groupBy(*rule_cols).agg(F.count("*").alias("population"))
    return sample_df.select(*rule_cols, "sample_no", "record_id", "row_count").join(
        totals_df, rule_cols
    )


def _get_quarantine_reasons(star: StarSchema, entity: str) -> DataFrame:
    """Return each rejected key's `removed_rows` and its last failed rule in the chain (`cause`)."""
    rules_sql = sql_strings(
        rule
        for rule_entity, rule, _ in validation.STANDARD_RULES
        if rule_entity == entity
    )
    last_rule_sql = f"get(array({rules_sql}), int(max(array_position(array({rules_sql}), quarantine_rule))) - 1)"
    return (
        star.table(f"{entity}_quarantine")
        .filter(F.col("severity") == ERROR)
        .groupBy(*RECORD_KEYS[entity])
        .agg(F.count("*").alias("removed_rows"), F.expr(f"{last_rule_sql} AS cause"))
    )
