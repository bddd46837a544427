"""Predict the expected charge for a visit so that unusual bills can be reviewed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.analytics.common import COMPLETED, has_status
from chartmill.functions.text import normalize_code
from chartmill.models.training import (
    TRAINING_CUTOFF,
    is_before_cutoff,
    fit_and_reload,
    model_path,
    aggregate_examples,
)
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import StarSchema, load_pseudonymized_star_schema
from chartmill.scratch import materialize

FEATURES = ("icd_code", "location", "lab_band", "code_and_labs")


def build_billing_features(
    star: StarSchema, cutoff: datetime, currency: str
) -> DataFrame:
    """Build diagnosis, location and lab features for completed visits billed in `currency`."""
    billed_visits = star.fact_visit.filter(
        has_status(COMPLETED)
        & (normalize_code("currency") == currency)
        & (F.col("billable_amount") > 0)
    )
    return star.with_lab_count(billed_visits).select(
        "visit_id",
        "billable_amount",
        "icd_code",
        "location",
        is_before_cutoff(cutoff).alias("training"),
        F.log("billable_amount").alias("label"),
        F.expr("string(floor(6 * log1p(lab_count))) AS lab_band"),
        F.expr("concat_ws(' ', icd_code, lab_count > 0) AS code_and_labs"),
    )


def charge_model(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    cutoff: datetime = TRAINING_CUTOFF,
    currency: str = "USD",
) -> DataFrame:
    """Fit and save a ridge regression, then predict `expected_amount` for each holdout visit.

    The label is the log of the amount, so effects are multiplicative, predictions are positive,
    and a few large outliers don't inflate them. Unseen codes and locations have a factor of 1.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    visits = materialize(build_billing_features(star, cutoff, currency), "bills")
    train_df, num_examples = aggregate_examples(visits.filter("training"), FEATURES)
    holdout_df = visits.filter("NOT training")
    if not num_examples:
        return holdout_df.selectExpr(
            "visit_id", "billable_amount", "double(NULL) AS expected_amount"
        )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**16
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=1 / num_examples,
        standardization=False,
        tol=1e-4,
        maxIter=30,
    )
    path = model_path(spark, output_dir, "charges")
    model = fit_and_reload(Pipeline(stages=[hasher, regression]), train_df, path)
    return model.transform(holdout_df).selectExpr(
        "visit_id", "billable_amount", "exp(prediction) AS expected_amount"
    )
