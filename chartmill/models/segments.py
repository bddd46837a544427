"""Segment patients by age and healthcare utilisation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.models.training import model_path
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import StarSchema, load_pseudonymized_star_schema
from chartmill.scratch import materialize
from chartmill.sinks.tables import write_table

FEATURES = ("age_scaled", "log_visits", "log_labs")

# Grid cell width. Patients in the same cell are aggregated into one weighted point for k-means.
_GRID_STEP = 0.05

Centroid = tuple[float, ...]


def build_usage_features(
    star: StarSchema, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each patient's age in units of 10,000 days and log-scaled visit and lab counts."""
    patient_key = "patient_id_hash"
    facts = star.dim_patient.selectExpr(
        patient_key, "date_of_birth", "0 AS visits", "0 AS labs"
    ).union(
        star.with_lab_count(star.fact_visit).selectExpr(
            patient_key, "NULL", "1", "lab_count"
        )
    )
    age_days = F.datediff(F.lit(settings.run_time.date()), F.max("date_of_birth"))
    return (
        facts.filter(F.isnotnull(patient_key))
        .groupBy(patient_key)
        .agg(
            (age_days / 10_000).alias("age_scaled"),
            F.log(F.sum("visits") + 1).alias("log_visits"),
            F.log(F.sum("labs") + 1).alias("log_labs"),
        )
    )


def find_centroids(points: DataFrame, segments: int) -> list[Centroid]:
    """Run k-means on the `FEATURES` of `points` and return the centroids in ascending order.

    No cluster is empty, and there are `segments` clusters unless there are fewer distinct points.
    The k-means iterations scan grid cells, so their cost doesn't scale with the patient count.
    """
    cells = points.groupBy(
        *(F.floor(F.col(name) / _GRID_STEP) for name in FEATURES)
    ).agg(F.array(*map(F.avg, FEATURES)).alias("mean"), F.count("*").alias("weight"))
    cells = materialize(cells.select("mean", "weight"), "cells")
    if cells.isEmpty():
        return []
    vectors = cells.select(array_to_vector("mean").alias("features"), "weight")
    # The block solver fails when there are fewer cells than segments.
    k_means = KMeans(
        k=segments, weightCol="weight", solver="row", seed=1, maxIter=60, tol=5e-3
    )
    model = k_means.fit(vectors)
    centroids = sorted(
        {tuple(centroid.tolist()) for centroid in model.clusterCenters()}
    )
    while True:
        # k-means can produce an empty cluster. Reseed it at the point farthest from any centroid.
        farthest_point = F.max(F.struct("nearest.distance", *FEATURES)).alias("worst")
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        nonempty_clusters = (
            assigned.groupBy("nearest.segment").agg(farthest_point).collect()
        )
        centroids = sorted(centroids[row.segment] for row in nonempty_clusters)
        distance, *point = max(row.worst for row in nonempty_clusters)
        if len(centroids) == segments or distance == 0:
            return centroids
        centroids = sorted([*centroids, tuple(point)])


def patient_segments(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    segments: int = 5,
) -> DataFrame:
    """Assign each patient a `segment`, numbered by age, and save segment sizes and feature means.

    Segments come from k-means on age, visit count and lab count, and support capacity planning by
    patient type.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    points = materialize(build_usage_features(star, settings), "usage")
    centroids = find_centroids(points, segments)
    assigned = points.withColumn(
        "segment", _nearest_centroid(centroids)["segment"] if centroids else F.lit(0)
    )
    profiles = assigned.groupBy("segment").agg(
        F.count("*").alias("patients"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    write_table(profiles, model_path(spark, output_dir, "patient_segments"))
    return assigned


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct with the nearest centroid's squared `distance` and its index as `segment`."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(FEATURES, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")
