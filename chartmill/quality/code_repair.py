"""Suggest corrections for mistyped diagnosis codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.spelling import one_edit_keys
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_star_schema
from chartmill.scratch import materialize


def invalid_code_candidates(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each invalid code in use, count the valid codes one edit away and suggest the best match.

    Prefer a code that differs only by a dot, then the most frequent, then the first in sort order.
    """
    star = load_star_schema(spark, folder, settings)
    visit_codes_df = star.fact_visit.selectExpr(
        "icd_code", "1 AS visits", "NOT icd_valid_flag AS invalid"
    )
    all_codes_df = visit_codes_df.unionByName(
        star.dim_icd.selectExpr("icd_code", "0 AS visits", "true AS listed"),
        allowMissingColumns=True,
    )
    code_stats_df = materialize(
        all_codes_df.filter("icd_code IS NOT NULL")
        .groupBy("icd_code")
        .agg(
            F.sum("visits").alias("uses"),
            F.count_if("invalid").alias("visits"),
            F.bool_or("listed").alias("listed"),
        ),
        "codes",
    )
    join_key = F.explode(one_edit_keys(F.col("icd_code"))).alias("key")
    invalid_df = code_stats_df.filter("visits > 0").select(
        "icd_code", "visits", join_key
    )
    candidates_df = code_stats_df.filter("listed").select(
        F.col("icd_code").alias("candidate"), "uses", join_key
    )
    sort_key = (
        "struct(replace(candidate, '.') != replace(icd_code, '.'), -uses, candidate)"
    )
    return (
        invalid_df.join(candidates_df, "key", "left")
        .groupBy("icd_code", "visits")
        .agg(
            F.count_distinct("candidate").alias("candidate_count"),
            F.expr(f"min({sort_key}) FILTER (WHERE candidate IS NOT NULL)")[
                "candidate"
            ].alias("suggested_code"),
        )
    )
