"""Deterministic record linkage for patients registered under multiple ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.privacy import hash_id
from chartmill.functions.spelling import edit_key, edit_slots
from chartmill.operators.graphs import connected_components
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.validation import validate
from chartmill.scratch import materialize


def patient_identity_clusters(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster each valid patient record with its duplicate registrations.

    Two records match when they share a birth date and either the first or last name, and the other
    name is within an edit distance of 1. Each cluster is a connected component of the matches,
    identified by its smallest patient id hash.
    """
    valid_patients = validate(spark, input_dir, settings).patients.kept()
    patients = materialize(
        valid_patients.select(
            hash_id(F.col("patient_id")).alias("node"),
            F.to_date("date_of_birth").alias("born"),
            "first_name",
            "last_name",
        ),
        "patients",
    )
    components = connected_components(_links(patients))
    cluster_sizes = components.groupBy("component").agg(
        (F.count("*") + 1).alias("size")
    )
    assignments = patients.join(components, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component"
    )
    return lookup(assignments, cluster_sizes, ["component"]).selectExpr(
        "node AS patient_id_hash",
        "component AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _links(patients: DataFrame) -> DataFrame:
    """Build the match graph's edges. The edge count is linear even for placeholder birth dates.

    Records that share a blocking key and an edit key all match each other, so linking each one to
    the group's smallest node is enough to connect them.
    """
    block_cols = ["born", "side", "same"]
    candidates = patients.filter("first_name != '' AND last_name != ''").selectExpr(
        "node",
        "born",
        "stack(2, 1, first_name, last_name, 2, last_name, first_name) AS (side, same, other)",
    )
    name = F.col("other")
    match_keys = _drop_singleton_groups(candidates, block_cols).withColumn(
        "slot", F.explode(edit_slots(name))
    )
    match_keys = match_keys.select(
        "node", *block_cols, edit_key(name, F.col("slot")).alias("key")
    )
    match_keys = materialize(
        _drop_singleton_groups(match_keys, [*block_cols, "key"]), "spellings"
    )
    min_nodes = match_keys.groupBy(*block_cols, "key").agg(
        F.min("node").alias("a"), F.count("*").alias("n")
    )
    edges = lookup(match_keys, min_nodes.filter("n > 1"), [*block_cols, "key"], "inner")
    return edges.selectExpr("a", "node AS b")


def _drop_singleton_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop single-row groups, which cover most rows, by counting 64-bit hashes of `group_cols`.

    A hash collision only retains extra rows, so no match is lost.
    """
    hashed = df.withColumn("digest", F.xxhash64(*group_cols))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1"), "shared"
    )
    return lookup(hashed, duplicate_hashes, ["digest"], "left_semi").drop("digest")
