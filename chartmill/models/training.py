"""Shared helpers for supervised models: time-based train/holdout split and model persistence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import timestamp_literal
from chartmill.scratch import materialize, resolve_output_dir

# Visits before this timestamp are used for training; the rest are held out for evaluation.
TRAINING_CUTOFF = datetime(2025, 7, 1)


def is_before_cutoff(cutoff: datetime) -> Column:
    """Return whether a visit falls in the training period."""
    return F.col("visit_date") < timestamp_literal(cutoff)


def model_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of model `name` under `output_dir`, or under a new scratch folder if unset."""
    return f"{resolve_output_dir(spark, output_dir)}/models/{name}"


def aggregate_examples(
    examples: DataFrame, feature_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the mean `label` and count `weight` per feature combination, plus the total weight.

    Fitting a linear model to these weighted rows is equivalent to fitting it to the raw examples,
    but the cost of each iteration no longer scales with the number of visits.
    """
    aggregated = examples.groupBy(*feature_cols).agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    aggregated = materialize(aggregated, "examples")
    return aggregated, aggregated.select(F.sum("weight")).first()[0] or 0


def fit_and_reload(pipeline: Pipeline, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit, save and reload `pipeline`, so that scoring uses the persisted model."""
    pipeline.fit(train_df).write().overwrite().save(path)
    return PipelineModel.load(path)
