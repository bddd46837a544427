"""Probabilistic record linkage of patients across all extracts.

Records that share a patient ID form one *registration*; a record without an ID is its own
registration. Two registrations are link candidates when they match on two of first name, last name
and birth date. The agreement level of the third field is then `equal`, `near` (one edit apart, or
a birth year off by one) or `different`.

The strength of a match depends on how common its values are. Value frequencies give the expected
number of coincidental matches, `chance`. The true match `rate` of each agreement pattern is
estimated without labels by expectation-maximisation (EM): it is the share of observed matches that
chance cannot explain. Weak evidence is therefore discounted automatically as the population grows.
Candidates are processed as groups and never expanded into pairs.

Frequencies are computed over distinct value combinations, so a person may have any number of IDs.
A group is judged to contain different people if it has many values in the third field, both sexes,
or a placeholder birth date that is far more frequent than any real one.

Registrations and groups are keyed by 64-bit hashes, whose collision rate is far below the model's
error rate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.privacy import hash_id
from chartmill.functions.spelling import edit_key, edit_slots
from chartmill.functions.text import null_if_empty
from chartmill.layout import PATIENTS
from chartmill.operators.graphs import connected_components
from chartmill.operators.joins import lookup, mark_members
from chartmill.plans.cleaning import standardize_patients
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.scratch import materialize, resolve_output_dir
from chartmill.sinks.tables import write_table
from chartmill.sources.extracts import read_entity

FIELDS = ("first_name", "last_name", "date_of_birth")

# A birth date is a placeholder if its frequency exceeds the average date's by this factor.
_PLACEHOLDER_DATE_FACTOR = 20
# Tolerated fraction of a person's records with the wrong sex.
_SEX_MISMATCH_RATE = 0.2

_PATTERN_COLUMNS = ["field", "agreement", "has_id"]
_EM_STEPS = 200

# Sentinel slots for the `different` and `equal` match keys. `near` slots are numbered from 0.
_DIFFERENT, _EQUAL = -2, -1


def link_records(
    records: DataFrame, min_probability: float = 0.9
) -> tuple[DataFrame, DataFrame]:
    """Link standardised patient `records` that belong to the same person.

    Returns:
        The records with `person_id` and `link_probability` (the probability of the registration's
        best link, if any), and the estimated match `rate` of each agreement pattern.
    """
    field_exprs = {name: null_if_empty(F.col(name)) for name in FIELDS[:2]}
    field_exprs["date_of_birth"] = F.to_date("date_of_birth").cast("string")
    records = records.withColumns(
        {f"_{name}": value for name, value in field_exprs.items()}
    )
    fields_json = F.to_json(F.struct(*(f"_{name}" for name in FIELDS)))
    node = F.xxhash64(hash_id(F.coalesce("patient_id", fields_json)))
    records = materialize(records.withColumn("node", node), "records")

    field_columns = (F.col(f"_{name}").alias(name) for name in FIELDS)
    profiles = records.groupBy(
        "node", F.isnotnull("patient_id").alias("has_id"), *field_columns
    )
    is_female = (
        "CASE upper(left(trim(gender), 1)) WHEN 'F' THEN true WHEN 'M' THEN false END"
    )
    profiles = materialize(
        profiles.agg(F.expr(f"max({is_female}) AS female")), "profiles"
    )
    population = dict(
        profiles.groupBy("has_id").agg(F.count_distinct("node")).collect()
    )
    candidates = materialize(_find_link_candidates(profiles), "candidates")
    rates = materialize(_estimate_match_rates(candidates, population), "rates")

    links = (
        lookup(candidates, rates, _PATTERN_COLUMNS, "inner")
        .withColumn(
            "probability",
            F.expr("try_divide(rate, rate - (1 - rate) * expm1(-chance))"),
        )
        .where(F.col("probability") >= min_probability)
    )
    components = connected_components(links.selectExpr("node AS a", "partner AS b"))
    best_links = (
        links.selectExpr("explode(array(node, partner)) AS node", "probability")
        .groupBy("node")
        .agg(F.max("probability").alias("link_probability"))
    )
    linked = lookup(records, best_links.join(components, "node", "left"), ["node"])
    linked = linked.withColumn("person_id", F.coalesce("component", "node"))
    return linked.drop("node", "component", *(f"_{name}" for name in FIELDS)), rates


def probabilistic_patient_linkage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign a `person_id` to every row of the current patient sheet and the historical extracts.

    `extract_date` is null for rows of the current sheet, and `patient_id_hash` is null where the ID
    is missing. The output contains no names or raw IDs. The estimated match rates are written to
    `models/patient_linkage`.
    """
    current = read_entity(spark, input_dir, PATIENTS).select(*PATIENTS.columns)
    historical = read_entity(spark, input_dir, PATIENTS, "patient_extracts")
    records = historical.select(*PATIENTS.columns, "extract_date").unionByName(
        current, True
    )
    linked, rates = link_records(standardize_patients(records, settings))
    write_table(
        rates, f"{resolve_output_dir(spark, output_dir)}/models/patient_linkage"
    )
    return linked.select(
        "extract_date",
        hash_id(F.col("patient_id")).alias("patient_id_hash"),
        F.sha2(F.to_json(F.struct(*PATIENTS.columns)), 256).alias("record_hash"),
        "person_id",
        "link_probability",
    )


def _find_link_candidates(profiles: DataFrame) -> DataFrame:
    """Return the best `partner` and its `chance` for each registration and agreement pattern."""
    identities = materialize(profiles.select(*FIELDS).distinct(), "identities")
    population = max(identities.count(), 1)
    value_freqs = materialize(
        identities.unpivot([], list(FIELDS), "field", "value")
        .where("value IS NOT NULL")
        .groupBy("field", "value")
        .agg((F.count("*") / population).alias("share")),
        "value-shares",
    )
    entries = _explode_blocking_keys(
        _flag_placeholder_birth_dates(profiles, value_freqs)
    )
    members = materialize(
        lookup(entries, _build_blocks(entries, value_freqs), ["block"], "inner"),
        "members",
    )
    members = _explode_match_keys(members)
    sex_mismatches = f"least(count_if(female), count_if(NOT female)) - {_SEX_MISMATCH_RATE}D * count(*)"
    groups = materialize(
        members.groupBy("block", "form", F.expr("agreement = 'near' AS near"))
        .agg(
            F.expr(
                f"greatest(count_if(stand_in) - 2, {sex_mismatches} - 1) AS strangers"
            ),
            F.expr("min(node) AS lowest"),
            F.expr("max(node) AS highest"),
            F.expr("min(hash(value)) != max(hash(value)) AS varied"),
        )
        .where("lowest != highest AND (varied OR NOT near)"),
        "groups",
    )
    match_keys = lookup(
        _explode_match_keys(value_freqs),
        groups.select("form").distinct(),
        ["form"],
        "left_semi",
    )
    key_freqs = materialize(
        match_keys.groupBy("form").agg(F.sum("share").alias("share")), "forms"
    )
    group_members = materialize(
        lookup(members, groups, ["block", "form"], "left_semi"), "grouped"
    )
    group_stats = lookup(groups, key_freqs, ["form"])
    matches = lookup(group_members, group_stats, ["block", "form"], "inner").selectExpr(
        "node",
        *_PATTERN_COLUMNS,
        "IF(node = lowest, highest, lowest) AS partner",
        f"""greatest(greatest({population} * block_share, block_values - 2) * coalesce(share, 1),
                     strangers) AS chance""",
    )
    # Keep only the lowest-chance partner per pattern to bound the rows per registration.
    best_matches = matches.groupBy("node", *_PATTERN_COLUMNS).agg(
        F.expr("min(struct(chance, partner)) AS best")
    )
    # An `equal` or `near` match on a field also appears as `different`; avoid double counting it.
    has_closer_match = F.bool_or(F.col("agreement") != "different").over(
        Window.partitionBy("node", "field")
    )
    return (
        best_matches.withColumn("closer", has_closer_match)
        .where("agreement != 'different' OR NOT closer")
        .select("node", *_PATTERN_COLUMNS, "best.*")
    )


def _flag_placeholder_birth_dates(
    profiles: DataFrame, value_freqs: DataFrame
) -> DataFrame:
    """Flag overly frequent birth dates in `stand_in`, since real ones are nearly uniform."""
    dates = value_freqs.where("field = 'date_of_birth'").selectExpr(
        "value AS date_of_birth", "share"
    )
    placeholders = dates.where(
        F.col("share")
        > _PLACEHOLDER_DATE_FACTOR * dates.select(F.avg("share")).scalar()
    )
    return mark_members(profiles, placeholders, ["date_of_birth"], "stand_in")


def _explode_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Emit a row per profile and `field`, with its `value` and a `block` key from the other two."""
    stack_args = []
    for field in FIELDS:
        other_fields = (name for name in FIELDS if name != field)
        hashes = (
            f"IF({name} IS NULL, NULL, xxhash64('{name}', {name}))"
            for name in other_fields
        )
        stack_args += [f"'{field}'", field, *hashes]
    stack_expr = (
        f"stack(3, {', '.join(stack_args)}) AS (field, value, other_1, other_2)"
    )
    entries = profiles.selectExpr("node", "has_id", "female", "stand_in", stack_expr)
    return entries.withColumn("block", F.expr("other_1 ^ other_2"))


def _build_blocks(entries: DataFrame, value_freqs: DataFrame) -> DataFrame:
    """Return the blocks that contain more than one registration.

    `block_share` is the fraction of the population expected in the block by chance, and
    `block_values` is the number of distinct values of the third field.
    """
    blocks = (
        entries.where("block IS NOT NULL")
        .groupBy("other_1", "other_2", F.xxhash64("value"))
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .groupBy("other_1", "other_2")
        .agg(
            F.expr("min(lowest) != max(highest) AS shared"),
            F.count("*").alias("block_values"),
        )
        .where("shared")
    )
    for side in (1, 2):
        side_freqs = value_freqs.selectExpr(
            f"xxhash64(field, value) AS other_{side}", f"share AS _{side}"
        )
        blocks = lookup(blocks, side_freqs, [f"other_{side}"])
    return blocks.selectExpr(
        "other_1 ^ other_2 AS block", "_1 * _2 AS block_share", "block_values"
    )


def _explode_match_keys(df: DataFrame) -> DataFrame:
    """Explode rows by `agreement` level and match key (`form`).

    Two values agree at a level when they share a match key for that level.
    """
    value = F.col("value")
    slot = F.col("slot")
    is_date = F.col("field") == "date_of_birth"
    near_slots = F.when(is_date, F.lit([0, 1])).otherwise(edit_slots(value))
    slots = F.when(value.isNull(), F.lit([_DIFFERENT])).otherwise(
        F.concat(F.lit([_DIFFERENT, _EQUAL]), near_slots)
    )
    agreement = F.when(slot == _DIFFERENT, "different").when(slot == _EQUAL, "equal")
    key_value = (
        F.when(slot == _DIFFERENT, "")
        .when(slot == _EQUAL, value)
        .when(is_date, (F.year(value.try_cast("date")) + slot).cast("string"))
        .otherwise(edit_key(value, slot))
    )
    return (
        df.withColumn("slot", F.explode(slots))
        .withColumn("agreement", agreement.otherwise("near"))
        .withColumn("form", F.xxhash64("field", "agreement", key_value))
    )


def _estimate_match_rates(
    candidates: DataFrame, population: dict[bool, int]
) -> DataFrame:
    """Estimate the fraction of registrations with a true match for each pattern, using EM.

    A registration shows the pattern with probability `1 - (1 - rate) * exp(-chance)`. The
    likelihood is maximised over a histogram of `chance`, which has a few hundred bins regardless
    of data size.
    """
    columns, steps = _PATTERN_COLUMNS, _EM_STEPS

    def fit_rate(bins: pd.DataFrame) -> pd.DataFrame:
        total = population[bool(bins["has_id"].iloc[0])]
        counts = bins["seen"].to_numpy()
        chance_prob = -np.expm1(-bins["chance"].to_numpy())
        rate = counts.sum() / total
        for _ in range(steps):
            rate = (counts * rate / (rate + (1 - rate) * chance_prob)).sum() / total
        return bins[columns].head(1).assign(candidates=counts.sum(), rate=rate)

    return (
        candidates.groupBy(
            *_PATTERN_COLUMNS, F.floor(F.log("chance") * 10).alias("bin")
        )
        .agg(F.count("*").alias("seen"), F.avg("chance").alias("chance"))
        .groupBy(*_PATTERN_COLUMNS)
        .applyInPandas(
            fit_rate,
            "field string, agreement string, has_id boolean, candidates bigint, rate double",
        )
    )
