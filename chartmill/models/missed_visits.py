"""Predict which booked visits will be cancelled or missed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.analytics.common import (
    COMPLETED,
    MISSED,
    has_status,
    visits_with_demographics,
)
from chartmill.models.training import (
    TRAINING_CUTOFF,
    is_before_cutoff,
    fit_and_reload,
    model_path,
    aggregate_examples,
)
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import StarSchema, load_pseudonymized_star_schema
from chartmill.scratch import materialize

CATEGORICAL_FEATURES = ("location", "weekday", "hour", "age_group")
NUMERIC_FEATURES = ("miss_record", "attendance")


def build_booking_features(star: StarSchema, cutoff: datetime) -> DataFrame:
    """Build features for completed and missed visits from attributes known at booking time.

    Attendance history comes from the patient's training visits. Each training visit is excluded
    from its own history (leave-one-out) to prevent target leakage.
    """
    labeled_visits = visits_with_demographics(star).filter(
        has_status(COMPLETED, *MISSED)
    )
    visits = labeled_visits.select(
        "visit_id",
        "patient_id_hash",
        "location",
        has_status(*MISSED).alias("missed"),
        is_before_cutoff(cutoff).alias("training"),
        F.weekday("visit_date").alias("weekday"),
        F.hour("visit_date").alias("hour"),
        F.expr("age_years DIV 6 AS age_group"),
    )
    visits = materialize(visits, "bookings")
    attendance_history = (
        visits.filter("training")
        .groupBy("patient_id_hash")
        .agg(F.count("*").alias("booked"), F.count_if("missed").alias("absent"))
    )
    return lookup(visits, attendance_history, ["patient_id_hash"]).selectExpr(
        "visit_id",
        "missed",
        "training",
        "double(missed) AS label",
        *CATEGORICAL_FEATURES,
        "coalesce(booked - int(training), 0) AS other_visits",
        "coalesce(absent - int(training AND missed), 0) AS other_misses",
        "4 * other_misses / (other_visits + 3) AS miss_record",
        "4 * (other_visits - other_misses) / (other_visits + 3) AS attendance",
    )


def missed_visit_model(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and save a logistic regression, then predict each holdout visit's miss `probability`.

    The features are location, weekday, hour, age and attendance history before `cutoff`.
    `missed` holds the actual outcome for evaluation.
    """
    visits = build_booking_features(
        load_pseudonymized_star_schema(spark, folder, settings), cutoff
    )
    train_df, num_examples = aggregate_examples(
        visits.filter("training"), ["missed", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
    )
    holdout_df = visits.filter("NOT training")
    if not num_examples:
        return holdout_df.select("visit_id", "missed", F.lit(0.5).alias("probability"))
    # Feature hashing needs no location vocabulary and gives unseen locations zero weight. The L2
    # penalty corresponds to a fixed prior on each weight, so it shrinks as the training set grows.
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        categoricalCols=list(CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=8 / num_examples, standardization=False, tol=1e-4
    )
    path = model_path(spark, output_dir, "missed_visits")
    model = fit_and_reload(Pipeline(stages=[hasher, regression]), train_df, path)
    return model.transform(holdout_df).select(
        "visit_id", "missed", vector_to_array("probability")[1].alias("probability")
    )
