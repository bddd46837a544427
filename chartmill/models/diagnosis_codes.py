"""Suggest a valid diagnosis code from the free-text reason for a visit.

The model is a decision list: a table mapping each word to its most likely code and a confidence
score. A reason is assigned the code of its highest-confidence word. The table has one row per word
rather than per word-code pair, so training takes two aggregations and scoring takes one
many-to-one join, regardless of the number of codes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.models.training import TRAINING_CUTOFF, is_before_cutoff, model_path
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_star_schema
from chartmill.scratch import materialize
from chartmill.sinks.tables import write_table

# `trust` is a word's precision smoothed with this many extra misses, which penalises rare words.
_MISS_PSEUDOCOUNT = 3


def fit_decision_list(examples: DataFrame) -> DataFrame:
    """Compute a `suggested_code` and `trust` score for each `word` in the training reasons.

    The empty string is added to every reason as a fallback token, so it maps to the most frequent
    code.
    """
    return (
        examples.select(
            "icd_code",
            F.explode(F.array_append(_distinct_reason_words(), "")).alias("word"),
        )
        .groupBy("word", "icd_code")
        .count()
        .groupBy("word")
        .agg(
            F.expr("min(struct(-count, icd_code)).icd_code AS suggested_code"),
            F.expr(f"max(count) / (sum(count) + {_MISS_PSEUDOCOUNT}) AS trust"),
        )
    )


def suggest_codes(visits: DataFrame, model: DataFrame) -> DataFrame:
    """Return each visit's ID, ICD code and validity flag with the code predicted from its reason."""
    visit_cols = ("visit_id", "icd_code", "icd_valid_flag")
    best_match = F.expr(
        "min(struct(-trust, suggested_code)) FILTER (WHERE trust IS NOT NULL)"
    )
    fallback = model.filter("word = ''").select(best_match).scalar()
    return (
        lookup(
            visits.select(
                *visit_cols, F.explode_outer(_distinct_reason_words()).alias("word")
            ),
            model,
            ["word"],
        )
        .groupBy(*visit_cols)
        .agg(best_match.alias("best"))
        .select(
            *visit_cols,
            F.least("best", fallback)["suggested_code"].alias("suggested_code"),
        )
    )


def diagnosis_code_model(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on validly coded visits before `cutoff` and score all other visits with a reason."""
    visits = load_star_schema(spark, folder, settings).fact_visit.filter(
        "reason_for_visit IS NOT NULL"
    )
    is_training = (F.col("icd_valid_flag") & is_before_cutoff(cutoff)).alias("training")
    visits = materialize(
        visits.select(
            "visit_id", "icd_code", "icd_valid_flag", "reason_for_visit", is_training
        ),
        "reasons",
    )
    model = write_table(
        fit_decision_list(visits.filter("training")),
        model_path(spark, output_dir, "diagnosis_codes"),
    )
    return suggest_codes(visits.filter("NOT training"), model)


def _distinct_reason_words() -> Column:
    """Tokenise `reason_for_visit` into distinct lowercase words."""
    words = F.regexp_extract_all(
        F.lower("reason_for_visit"), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    return F.array_distinct(words)
