"""Revalidate visit ICD codes against the dated additions and retirements in `icd_changes`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.joins import lookup_as_of
from chartmill.plans.cleaning import standardize_codes
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import write_missing_tables
from chartmill.plans.validation import validate
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks.tables import stored_table
from chartmill.sources.extracts import read_input


def apply_code_notices(notices: DataFrame, output_dir: str) -> DataFrame:
    """Update `icd_valid_flag` in the stored `fact_visit`, and return the visits that changed.

    An as-of join selects the latest notice for each visit's code on or before the visit date.
    RETIRE takes precedence in a tie. Visits with no matching notice keep their flag.
    """
    code_validity = (
        standardize_codes(notices)
        .filter("effective_date IS NOT NULL AND change_type IN ('ADD', 'RETIRE')")
        .groupBy("icd_code", "effective_date")
        .agg(F.expr("bool_and(change_type = 'ADD') AS valid"))
    )
    fact = stored_table(notices.sparkSession, output_dir, "fact_visit")
    joined = lookup_as_of(
        fact.read(),
        code_validity,
        ["icd_code"],
        F.to_date("visit_date"),
        "effective_date",
        "inner",
    )
    updates = joined.filter("valid != icd_valid_flag").withColumn(
        "icd_valid_flag", F.col("valid")
    )
    updates = materialize(updates.drop("valid"), "flipped-visits")
    fact.merge(updates.drop("effective_date"))
    return updates.select(
        "visit_id", "icd_code", "visit_date", "icd_valid_flag", "effective_date"
    )


def code_revalidation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply ICD code notices to `fact_visit`, and return the visits whose validity flag changed.

    If `fact_visit` does not exist in `output_dir`, it is first built from the raw extracts.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    write_missing_tables(validate(spark, input_dir, settings), output_dir)
    return apply_code_notices(read_input(spark, input_dir, "icd_changes"), output_dir)
