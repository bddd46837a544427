"""Reports on provider visit volume, completion rates, coding quality and return visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.analytics.common import (
    COMPLETED,
    MISSED,
    PATIENT_HASH_TO_BINARY,
    completed_visits,
    has_status,
)
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_pseudonymized_star_schema
from chartmill.scratch import materialize

RETURN_WINDOW_SECONDS = 72 * 3600


def provider_scorecard(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly volume, volume rank, completion, coding quality and lab use per provider.

    Rates are relative to all of the provider's visits that month. Missed visits are cancellations
    and no-shows. Providers with equal volume share a rank.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    visit_count = F.count("*")
    monthly = (
        star.with_lab_count(star.fact_visit)
        .groupBy("provider_id", F.trunc("visit_date", "month").alias("visit_month"))
        .agg(
            visit_count.alias("visits"),
            F.count_distinct("patient_id_hash").alias("patients"),
            (F.count_if(has_status(COMPLETED)) / visit_count).alias("completed_rate"),
            (F.count_if(has_status(*MISSED)) / visit_count).alias("missed_rate"),
            (F.count_if(~F.col("icd_valid_flag")) / visit_count).alias(
                "invalid_code_rate"
            ),
            (F.sum("lab_count") / visit_count).alias("labs_per_visit"),
        )
    )
    monthly = materialize(monthly, "provider-months")
    # Rank the few distinct volumes to avoid sorting all of a month's providers in a single task.
    volume_counts = monthly.groupBy("visit_month", "visits").count()
    rank_window = Window.partitionBy("visit_month").orderBy(F.desc("visits"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = volume_counts.select("visit_month", "visits", rank.alias("volume_rank"))
    return lookup(monthly, ranks, ["visit_month", "visits"], "inner")


def return_visits_72h(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each provider's rate of completed visits followed by another within 72 hours.

    An early return, to any provider, can indicate that the index visit did not resolve the
    complaint, especially when the ICD code is the same.
    """
    visits = completed_visits(
        load_pseudonymized_star_schema(spark, folder, settings).fact_visit
    ).selectExpr(
        PATIENT_HASH_TO_BINARY,
        "provider_id",
        "icd_code",
        "bigint(visit_date - TIMESTAMP_NTZ '0001-01-01 00:00:00') AS second",
        f"second DIV {RETURN_WINDOW_SECONDS} AS span",
    )
    visits = materialize(visits, "completed-visits")
    flagged = _flag_return_visits(visits, visits, ["patient"], "returned")
    flagged = _flag_return_visits(flagged, visits, ["patient", "icd_code"], "same_code")
    return flagged.groupBy("provider_id").agg(
        F.expr("count(*) AS index_visits"),
        F.expr("count_if(returned) AS returned_visits"),
        F.expr("count_if(same_code) AS same_code_visits"),
        F.expr("count_if(returned) / count(*) AS return_rate"),
    )


def _flag_return_visits(
    index_visits: DataFrame, visits: DataFrame, join_keys: Sequence[str], flag: str
) -> DataFrame:
    """Flag index visits followed by a visit with the same join keys within the return window.

    Visits are grouped into time buckets the length of the window. A return exists if and only if
    the last visit in the same bucket is later than the index visit, or the first visit in the next
    bucket falls within the window. Two aggregates per bucket therefore avoid sorting a patient's
    visits or comparing them pairwise.
    """
    bucket_bounds = (
        visits.selectExpr(
            *join_keys,
            "stack(2, span, second, NULL, span - 1, NULL, second) AS (span, own, next)",
        )
        .groupBy(*join_keys, "span")
        .agg(
            F.max("own").alias("last_own"),
            F.min("next").alias("first_next"),
            F.count("*").alias("n"),
        )
        .filter("last_own IS NOT NULL AND n > 1")
    )
    has_return = F.expr(
        f"last_own > second OR first_next <= second + {RETURN_WINDOW_SECONDS}"
    )
    flagged = lookup(index_visits, bucket_bounds, [*join_keys, "span"]).withColumn(
        flag, has_return
    )
    return flagged.drop("last_own", "first_next", "n")
