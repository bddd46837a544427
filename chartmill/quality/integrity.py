"""Validate key uniqueness, referential integrity, aggregates and masking in the star schema."""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.privacy import NAME_MASK
from chartmill.layout import CURATED_KEYS
from chartmill.operators.joins import lookup, mark_members
from chartmill.operators.rules import (
    EVIDENCE_COLUMN,
    Rule,
    apply_rules,
    has_parent,
    unique,
)
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import StarSchema, materialize_star_schema


def integrity_rules(star: StarSchema) -> dict[str, list[Rule]]:
    """Return the integrity rules for each curated table, excluding key uniqueness."""

    def foreign_key_rule(name: str, table: str, *columns: str) -> Rule:
        return has_parent(name, star.table(table).select(*columns).distinct(), columns)

    def visit_count_rule(key: str, count_col: str) -> Rule:
        counts_df = star.fact_visit.groupBy(key).agg(
            F.count("*").alias(EVIDENCE_COLUMN)
        )
        return Rule(
            "WRONG_TOTAL",
            f"NOT {count_col} <=> {EVIDENCE_COLUMN}",
            prepare=lambda df: lookup(df, counts_df, [key], nulls_match=True),
        )

    def metric_exists_rule(name: str, table: str, key: str) -> Rule:
        add_flag = partial(
            mark_members, table=star.table(table), on=[key], nulls_match=True
        )
        return Rule(
            name,
            f"NOT {EVIDENCE_COLUMN}",
            prepare=lambda df: add_flag(df, flag=EVIDENCE_COLUMN),
        )

    patient_key = star.patient_key
    mask_regex = rf"(?s)\A.{re.escape(NAME_MASK)}\z"
    both_masked = F.col("first_name").rlike(mask_regex) & F.col("last_name").rlike(
        mask_regex
    )
    visit_patients_df = star.fact_visit.groupBy("visit_id").agg(
        F.min(patient_key).alias("_owner")
    )
    return {
        "dim_patient": [Rule("UNMASKED_NAME", ~both_masked)],
        "dim_provider": [
            foreign_key_rule("PROVIDER_WITHOUT_VISIT", "fact_visit", "provider_id")
        ],
        "dim_icd": [],
        "fact_visit": [
            foreign_key_rule("UNKNOWN_PATIENT", "dim_patient", patient_key),
            foreign_key_rule("UNKNOWN_PROVIDER", "dim_provider", "provider_id"),
            foreign_key_rule("UNKNOWN_CODE", "dim_icd", "icd_code"),
            metric_exists_rule(
                "PROVIDER_WITHOUT_TOTAL", "provider_metrics", "provider_id"
            ),
            metric_exists_rule("CODE_WITHOUT_TOTAL", "diagnosis_metrics", "icd_code"),
        ],
        "fact_lab": [
            has_parent("UNKNOWN_VISIT", visit_patients_df, ["visit_id"]),
            Rule("OTHER_PATIENT_THAN_VISIT", f"NOT {patient_key} <=> _owner"),
        ],
        "provider_metrics": [visit_count_rule("provider_id", "total_visits")],
        "diagnosis_metrics": [visit_count_rule("icd_code", "diagnosis_count")],
    }


def star_integrity_check(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count uniqueness, foreign key, aggregate and masking violations in each curated table.

    After a batch run only two counts can be nonzero, since duplicate code list entries and unlisted
    codes are kept on purpose. Any other violation means a table is stale after later changes.
    Uniqueness and foreign key checks skip null keys, but visits with a null code must still have
    a metrics row.
    """
    star = materialize_star_schema(spark, folder, settings, CURATED_KEYS)
    table_keys = CURATED_KEYS | {"dim_patient": (star.patient_key,)}
    count_dfs = []
    for table_name, rules in integrity_rules(star).items():
        rule_chain = [unique("REPEATED_KEY", table_keys[table_name]), *rules]
        results = apply_rules(star.table(table_name), rule_chain, independent=True)
        count_dfs.append(results.counts().withColumn("table_name", F.lit(table_name)))
    output_cols = ("table_name", "rule", "rows_checked", "violations")
    return reduce(DataFrame.union, count_dfs).select(*output_cols)
