"""Data quality reports: custom rule chains, independent rule evaluation and site scorecards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import parse_timestamp, timestamp_literal
from chartmill.layout import VISITS
from chartmill.operators.rules import (
    WARN,
    Rule,
    apply_rules,
    judged_once,
    not_after,
    not_null,
    unique,
)
from chartmill.parallel import run_concurrently
from chartmill.plans import cleaning, validation
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.tables import write_table
from chartmill.sources.extracts import read_entity


def scheduling_rules(settings: RunSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return scheduling and billing rules for standardized visits, with no foreign key checks."""
    follow_up_ts = parse_timestamp(F.col("follow_up_date"), settings.date_formats)
    return [
        not_null(validation.NULL_VIOLATION, ["visit_id", "visit_date"]),
        Rule("NEGATIVE_AMOUNT", "billable_amount < 0", WARN),
        not_after(
            "VISIT_IN_FUTURE", "visit_date", timestamp_literal(settings.run_time)
        ),
        unique(
            "DOUBLE_BOOKING",
            ["patient_id", "provider_id", "visit_date"],
            nulls_match=True,
        ),
        Rule(
            "FOLLOW_UP_BEFORE_VISIT",
            F.to_date(follow_up_ts) < F.to_date("visit_date"),
            WARN,
        ),
    ]


def custom_rule_chain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Apply `rules` (default: `scheduling_rules`) to the visits and return each failure.

    Valid rows, quarantined rows and per-rule counts are written under `custom_rules`.
    """
    report_dir = f"{resolve_output_dir(spark, output_dir)}/custom_rules"
    visits_df = cleaning.standardize_visits(
        read_entity(spark, input_dir, VISITS), settings
    )
    rule_chain = scheduling_rules(settings) if rules is None else rules
    results = apply_rules(visits_df, rule_chain)
    with judged_once(results):
        quarantine_df, _, _ = run_concurrently(
            spark,
            lambda: write_table(results.quarantined(), f"{report_dir}/quarantine"),
            lambda: write_table(results.kept(), f"{report_dir}/kept"),
            lambda: write_table(results.counts(), f"{report_dir}/counts"),
        )
    return quarantine_df.select(
        "visit_id", "received_at", "quarantine_rule", "severity"
    )


def independent_rule_report(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count rows per combination of failed rules, including failures hidden by an earlier one.

    `failed_rules` holds the rule names joined with `+`, or NONE. Duplicate keys are detected across
    all rows, while foreign keys are still checked against valid patients and visits only.
    """
    validated = validation.validate(spark, input_dir, settings).by_keys()
    entity_results = {
        "patients": validated.patients,
        "visits": validated.visits,
        "labs": validated.labs,
    }
    count_dfs = (
        apply_rules(results.source, results.rules, independent=True)
        .combinations()
        .withColumn("entity", F.lit(entity))
        for entity, results in entity_results.items()
    )
    return reduce(DataFrame.union, count_dfs).selectExpr(
        "entity",
        "IF(size(failed_rules) = 0, 'NONE', array_join(failed_rules, '+')) AS failed_rules",
        "row_count",
    )


def site_quality_scorecard(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count visit rows and failures of each rule by site and month received.

    `error_rate` is the fraction of rows rejected, and highlights sites that keep sending bad data.
    Duplicates are detected across all sites and months, and each counts toward its own group.
    """
    visit_results = validation.validate(spark, input_dir, settings).visits
    metric_rules = {
        "null_rows": validation.NULL_VIOLATION,
        "duplicate_rows": validation.DUPLICATE_RECORD,
        "before_birth_rows": validation.VISIT_BEFORE_DOB,
        "invalid_code_rows": validation.INVALID_ICD_CODE,
    }
    error_count = (
        F.col("null_rows") + F.col("duplicate_rows") + F.col("before_birth_rows")
    )
    return (
        visit_results.rows.groupBy(
            "location", F.expr("trunc(received_at, 'month') AS received_month")
        )
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(visit_results.failed(rule)).alias(name)
                for name, rule in metric_rules.items()
            ),
        )
        .withColumn("error_rate", error_count / F.col("row_count"))
    )
