"""Reports on lab test utilisation by diagnosis and lab result statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.analytics.common import (
    PATIENT_HASH_TO_BINARY,
    PATIENT_HASH_TO_HEX,
    numeric_results,
    visits_with_demographics,
)
from chartmill.functions.parsing import parse_number
from chartmill.functions.text import normalize_code
from chartmill.operators.joins import lookup
from chartmill.operators.medians import exact_median
from chartmill.operators.sequences import add_lookback_column
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_star_schema, load_pseudonymized_star_schema
from chartmill.scratch import materialize

RANGE_PERCENTILES = {"low_value": 0.025, "median_value": 0.5, "high_value": 0.975}
JUMP_FACTOR = 2


def lab_use_by_diagnosis(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the order rate and lift of each test for each valid ICD code.

    `order_rate` is the share of the code's visits that include the test. `lift` divides it by the
    test's rate across all visits with a valid code. A lift well above 1 indicates that the test is
    associated with the diagnosis.
    """
    star = load_star_schema(spark, folder, settings)
    visits = star.fact_visit.filter("icd_valid_flag")
    labs = star.labs_of(visits.select("visit_id", "icd_code"))
    # Add a row with a null test name per visit so the same aggregation yields per-code totals.
    code_tests = labs.select("icd_code", "test_name").union(
        visits.selectExpr("icd_code", "NULL")
    )
    counts = materialize(code_tests.groupBy("icd_code", "test_name").count(), "orders")
    order_counts = counts.filter("test_name IS NOT NULL").withColumnRenamed(
        "count", "tested_visits"
    )
    code_totals = counts.filter("test_name IS NULL").selectExpr(
        "icd_code", "count AS code_visits"
    )
    total_visits = code_totals.select(F.sum("code_visits")).scalar()
    test_totals = order_counts.groupBy("test_name").agg(
        F.sum("tested_visits").alias("test_visits")
    )
    rate = F.col("tested_visits") / F.col("code_visits")
    return (
        lookup(
            lookup(order_counts, code_totals, ["icd_code"]), test_totals, ["test_name"]
        )
        .withColumns(
            {"order_rate": rate, "lift": rate / (F.col("test_visits") / total_visits)}
        )
        .drop("test_visits")
    )


def lab_positivity_weekly(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each test's weekly positivity rate alongside the previous week's rate.

    Only positive and negative results are counted, grouped by visit week (starting on Monday). A
    rising rate gives early warning of an outbreak.
    """
    star = load_star_schema(spark, folder, settings)
    weekly = (
        star.labs_of(star.fact_visit.select("visit_id", "visit_date"))
        .withColumn("finding", normalize_code("test_value"))
        .filter("finding IN ('POSITIVE', 'NEGATIVE')")
        .groupBy("test_name", F.trunc("visit_date", "week").alias("week_start"))
        .agg(
            F.expr("count(*) AS results"),
            F.expr("count_if(finding = 'POSITIVE') AS positives"),
        )
        .selectExpr("*", "positives / results AS positivity")
    )
    window = Window.partitionBy("test_name").orderBy(F.unix_date("week_start"))
    previous_positivity = F.max("positivity").over(window.rangeBetween(-7, -7))
    return weekly.withColumn("previous_positivity", previous_positivity)


def lab_value_stats(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the range, mean, exact median and stddev of numeric results per test and gender.

    Values such as `<5` or `5 mg/dL` are counted in `results` but not in `numeric_results`. Outliers
    are not removed.
    """
    star = load_star_schema(spark, folder, settings)
    values = star.labs_of(
        visits_with_demographics(star).select("visit_id", "gender")
    ).select("test_name", "gender", parse_number(F.col("test_value")).alias("value"))
    values = materialize(values, "lab-values")
    group_cols = ["test_name", "gender"]
    stats = values.groupBy(*group_cols).agg(
        F.expr("count(*) AS results"),
        F.expr("count(value) AS numeric_results"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("avg(value) AS mean_value"),
        F.expr("stddev_samp(value) AS stddev_value"),
    )
    medians = exact_median(values, group_cols, "value", "median_value")
    return lookup(stats, medians, group_cols, nulls_match=True).select(
        *group_cols,
        "results",
        "numeric_results",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "stddev_value",
    )


def lab_value_change(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each numeric result with the patient's previous result for the same test.

    Results are ordered by visit. `jump` flags a positive value that is more than double or less
    than half the previous positive value, which often indicates a unit error.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    visits = star.fact_visit.filter("patient_id_hash IS NOT NULL")
    labs = star.labs_of(
        visits.selectExpr("visit_id", PATIENT_HASH_TO_BINARY, "visit_date")
    )
    with_previous = add_lookback_column(
        numeric_results(labs),
        "previous",
        lambda window: F.lag(F.struct("result_value", "visit_date")).over(window),
        keys=["patient", "test_name"],
        order=["visit_date", "visit_id"],
        block=F.to_date("visit_date"),
    )
    return with_previous.filter("previous IS NOT NULL").selectExpr(
        "visit_id",
        "test_name",
        PATIENT_HASH_TO_HEX,
        "result_value",
        "previous.result_value AS previous_value",
        "datediff(visit_date, previous.visit_date) AS days_between",
        f"""least(result_value, previous_value) > 0
            AND greatest(result_value, previous_value)
                > {JUMP_FACTOR} * least(result_value, previous_value) AS jump""",
    )


def implausible_lab_values(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    factor: float = 20,
) -> DataFrame:
    """Find likely data errors: results more than `factor` times above or below the test's median.

    No standard validation rule checks magnitude, and unlike `lab_value_change` this needs no prior
    result for the patient. Zero and negative results are treated as too low. Tests with a
    non-positive median are excluded because the ratio is not meaningful.
    """
    star = load_star_schema(spark, folder, settings)
    results = numeric_results(star.labs_of(star.fact_visit.select("visit_id"))).drop(
        "test_value"
    )
    results = materialize(results, "lab-values")
    medians = materialize(
        exact_median(results, ["test_name"], "result_value", "median"), "medians"
    )
    with_ratio = lookup(
        results, medians.filter("median > 0"), ["test_name"], "inner"
    ).selectExpr(
        *results.columns,
        "median AS median_value",
        "try_divide(result_value, median) AS ratio",
    )
    return with_ratio.filter(~F.col("ratio").between(1 / factor, factor))


def approx_lab_quantiles(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each test's median and central 95% range (relative rank error <= `1 / accuracy`)."""
    percentiles_by_test = (
        numeric_results(load_star_schema(spark, folder, settings).fact_lab)
        .groupBy("test_name")
        .agg(
            F.count("*").alias("numeric_results"),
            F.percentile_approx(
                "result_value", list(RANGE_PERCENTILES.values()), accuracy
            ).alias("at"),
        )
    )
    quantile_cols = (
        F.get("at", index).alias(name) for index, name in enumerate(RANGE_PERCENTILES)
    )
    return percentiles_by_test.select("test_name", "numeric_results", *quantile_cols)
