"""Reports on follow-up adherence and follow-up chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.analytics.common import (
    PATIENT_HASH_TO_BINARY,
    PATIENT_HASH_TO_HEX,
    completed_visits,
)
from chartmill.functions.parsing import parse_timestamp
from chartmill.operators.graphs import find_terminal_nodes
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_pseudonymized_star_schema
from chartmill.scratch import materialize

# A follow-up counts as kept if it occurs within this many days before or after its due date.
GRACE_DAYS = 3


def match_follow_ups(
    visits: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each completed visit that has a later follow-up date to its follow-up visit, if any.

    Each planned follow-up is exploded into the one or two week buckets its grace period overlaps,
    then joined to the patient's first visit of each day in those buckets. This avoids a pairwise
    comparison of all of a patient's visits.
    """
    due_timestamp = parse_timestamp(F.col("follow_up_date"), settings.date_formats)
    completed = completed_visits(visits).select(
        "visit_id",
        F.expr(PATIENT_HASH_TO_BINARY),
        "visit_date",
        F.to_date("visit_date").alias("visit_day"),
        F.to_date(due_timestamp).alias("due_date"),
    )
    completed = materialize(completed, "completed-visits")
    week_bucket_sql = "floor(unix_date({}) / 7)".format
    first_daily_visits = (
        completed.groupBy("patient", F.col("visit_day").alias("day"))
        .agg(F.min(F.struct("visit_date", "visit_id")).alias("answer"))
        .selectExpr("*", f"{week_bucket_sql('day')} AS week")
    )
    first_week, last_week = (
        week_bucket_sql(f"due_date {sign} {GRACE_DAYS}") for sign in "-+"
    )
    candidate_weeks = completed.filter("due_date > visit_day").selectExpr(
        "*", f"explode(sequence({first_week}, {last_week})) AS week"
    )
    in_grace_period = F.expr(
        f"day > visit_day AND abs(datediff(day, due_date)) <= {GRACE_DAYS}"
    )
    run_date = settings.run_time.date()
    return (
        lookup(
            candidate_weeks,
            first_daily_visits,
            ["patient", "week"],
            where=in_grace_period,
        )
        .groupBy("visit_id", "patient", "visit_day", "due_date")
        .agg(F.min("answer").alias("answer"))
        .selectExpr(
            "visit_id",
            PATIENT_HASH_TO_HEX,
            "visit_day",
            "due_date",
            "answer.visit_id AS follow_up_visit_id",
            "datediff(answer.visit_date, due_date) AS days_late",
            f"""CASE WHEN answer IS NOT NULL THEN 'KEPT'
                     WHEN due_date + {GRACE_DAYS} >= DATE '{run_date}' THEN 'PENDING'
                     ELSE 'MISSED' END AS outcome""",
        )
    )


def follow_up_adherence(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each planned follow-up as KEPT, MISSED or PENDING.

    A follow-up is matched to the patient's first subsequent completed visit within three days of
    the due date, with any provider. An unmatched follow-up is PENDING if that grace period has not
    ended at the run time.
    """
    visits = load_pseudonymized_star_schema(spark, folder, settings).fact_visit
    return match_follow_ups(visits, settings).drop("visit_day")


def follow_up_chains(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the chain length and final outcome for each visit whose follow-up was kept.

    A chain is CLOSED when its last visit has no planned follow-up.
    """
    visits = load_pseudonymized_star_schema(spark, folder, settings).fact_visit
    follow_ups = materialize(match_follow_ups(visits, settings), "follow-ups")
    edges = follow_ups.filter("outcome = 'KEPT'").selectExpr(
        "visit_id AS node",
        "follow_up_visit_id AS target",
        "1 AS hops",
        "datediff(due_date, visit_day) + days_late AS span_days",
    )
    unmatched = follow_ups.filter("outcome != 'KEPT'").selectExpr(
        "visit_id AS last", "outcome"
    )
    return lookup(find_terminal_nodes(edges), unmatched, ["last"]).selectExpr(
        "node AS visit_id",
        "last AS last_visit_id",
        "hops",
        "span_days",
        "coalesce(outcome, 'CLOSED') AS ending",
    )
