"""The ten standard validation rules, and the quarantine tables and counts that they produce.

Patients are validated first, then visits against valid patients, then labs against valid visits,
so an ERROR cascades from a visit to its labs. A visit with an unknown patient is not an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import timestamp_literal
from chartmill.functions.privacy import hash_id
from chartmill.functions.text import sql_strings
from chartmill.operators import rules
from chartmill.operators.rules import ERROR, WARN, Rule, RuleResults, apply_rules
from chartmill.plans import cleaning
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.sources.extracts import Extracts, read_extracts

NULL_VIOLATION = "NULL_VIOLATION"
DUPLICATE_RECORD = "DUPLICATE_RECORD"
DOB_IN_FUTURE = "DOB_IN_FUTURE"
VISIT_BEFORE_DOB = "VISIT_BEFORE_DOB"
ORPHAN_VISIT_ID = "ORPHAN_VISIT_ID"
INVALID_ICD_CODE = "INVALID_ICD_CODE"

# Entity, rule and severity, in the order in which reports and the audit trail number them.
STANDARD_RULES = (
    ("patients", NULL_VIOLATION, ERROR),
    ("patients", DUPLICATE_RECORD, ERROR),
    ("patients", DOB_IN_FUTURE, ERROR),
    ("visits", NULL_VIOLATION, ERROR),
    ("visits", DUPLICATE_RECORD, ERROR),
    ("visits", VISIT_BEFORE_DOB, ERROR),
    ("labs", NULL_VIOLATION, ERROR),
    ("labs", DUPLICATE_RECORD, ERROR),
    ("labs", ORPHAN_VISIT_ID, ERROR),
    ("visits", INVALID_ICD_CODE, WARN),
)

# Columns that must be non-null for a record to be usable.
PATIENT_NOT_NULL_COLUMNS = ("patient_id", "first_name", "last_name", "date_of_birth")
VISIT_NOT_NULL_COLUMNS = ("visit_id", "patient_id", "provider_id", "visit_date")
LAB_NOT_NULL_COLUMNS = ("visit_id", "test_name", "test_value")


def patient_rules(run_time: Column, scope: Sequence[str] = ()) -> list[Rule]:
    """Return the rules for standardized patients. Keys are compared within each `scope` group."""
    return [
        rules.not_null(NULL_VIOLATION, PATIENT_NOT_NULL_COLUMNS),
        rules.unique(DUPLICATE_RECORD, [*scope, "patient_id"]),
        rules.not_after(DOB_IN_FUTURE, "date_of_birth", run_time),
    ]


def visit_rules(
    births: DataFrame, codes: DataFrame, scope: Sequence[str] = ()
) -> list[Rule]:
    """Return the rules for standardized visits, given `Validation.births` and standardized codes.

    The rules add `icd_valid_flag` and the columns of `births` to each visit.
    """
    valid_codes_df = codes.selectExpr(*scope, "icd_code AS normal_code")
    join_keys = [*scope, "patient_id"]
    return [
        rules.not_null(NULL_VIOLATION, VISIT_NOT_NULL_COLUMNS),
        rules.unique(DUPLICATE_RECORD, [*scope, "visit_id"]),
        rules.not_before_parent(
            VISIT_BEFORE_DOB, "visit_date", births, join_keys, "_born_at"
        ),
        rules.listed(
            INVALID_ICD_CODE,
            valid_codes_df,
            [*scope, "normal_code"],
            "icd_valid_flag",
            WARN,
        ),
    ]


def lab_result_rules(
    scope: Sequence[str] = (), *, collapse: bool = False
) -> list[Rule]:
    """Return the rules for standardized labs that do not depend on visits.

    With `collapse` they are cheaper to apply, but cannot produce quarantine output.
    """
    build_unique_rule = rules.unique_collapsing if collapse else rules.unique
    return [
        rules.not_null(NULL_VIOLATION, LAB_NOT_NULL_COLUMNS),
        build_unique_rule(DUPLICATE_RECORD, [*scope, "visit_id", "test_name"]),
    ]


def lab_rules(
    visits: DataFrame, scope: Sequence[str] = (), *, collapse: bool = False
) -> list[Rule]:
    """Return all rules for standardized labs. They join the columns of `visits` to each lab."""
    orphan_rule = rules.has_parent(ORPHAN_VISIT_ID, visits, [*scope, "visit_id"])
    return [*lab_result_rules(scope, collapse=collapse), orphan_rule]


def build_visit_lookup(
    visits: RuleResults, settings: RunSettings, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the valid-visit lookup for `lab_rules`, with the curated patient key as `_patient`."""
    patient_key = "_patient_hash" if settings.hash_ids else "patient_id"
    return visits.kept().selectExpr(*scope, "visit_id", f"{patient_key} AS _patient")


def valid_visits(visits: RuleResults) -> DataFrame:
    """Return the visits that passed all ERROR rules, with `icd_code` normalized."""
    return (
        visits.kept().withColumn("icd_code", F.col("normal_code")).drop("normal_code")
    )


def quarantined_patients(patients: RuleResults) -> DataFrame:
    """Return the quarantined patient rows, unmasked."""
    return patients.quarantined().withColumn(
        "date_of_birth", F.to_date("date_of_birth")
    )


def quarantined_visits(visits: RuleResults) -> DataFrame:
    """Return the quarantined visit rows, with any birth date or code that caused the violation."""
    rule = F.col("quarantine_rule")
    code = F.when(rule == INVALID_ICD_CODE, F.col("normal_code")).otherwise(
        F.col("icd_code")
    )
    birth_date = F.when(rule == VISIT_BEFORE_DOB, F.to_date("_born_at"))
    return (
        visits.quarantined()
        .withColumns({"icd_code": code, "_born_at": birth_date})
        .drop("normal_code", "icd_valid_flag", "_patient_hash", "date_of_birth")
        .withColumnRenamed("_born_at", "date_of_birth")
    )


def quarantined_labs(labs: RuleResults) -> DataFrame:
    """Return the quarantined lab rows."""
    return labs.quarantined().drop("_patient")


class Validation:
    """Results of the standard rules for one set of extracts, planned lazily on first access.

    With `scope` columns, such as a workbook ID, each group of rows is validated independently.
    `planned` lists the rule results requested so far. Callers that precompute duplicate keys
    should set `is_tallied`, since flagging duplicates is then cheaper than collapsing them.
    """

    def __init__(
        self,
        extracts: Extracts,
        settings: RunSettings = DEFAULT_SETTINGS,
        scope: Sequence[str] = (),
    ) -> None:
        self.extracts = extracts
        self.settings = settings
        self.scope = tuple(scope)
        self.planned: list[RuleResults] = []
        self.is_tallied = False

    @cached_property
    def codes(self) -> DataFrame:
        """The standardized ICD code list."""
        return cleaning.standardize_codes(self.extracts.icd, self.settings)

    @cached_property
    def patients(self) -> RuleResults:
        """The rule results for patients."""
        patients_df = cleaning.standardize_patients(
            self.extracts.patients, self.settings
        )
        run_time = timestamp_literal(self.settings.run_time)
        return self._judge(patients_df, patient_rules(run_time, self.scope))

    @cached_property
    def visits(self) -> RuleResults:
        """The rule results for visits."""
        return self.visits_inheriting()

    @cached_property
    def labs(self) -> RuleResults:
        """The rule results for labs. `_patient` is the curated patient key of the lab's visit."""
        return self._judge_labs(collapse=False)

    def labs_in_brief(self) -> RuleResults:
        """Return lab rule results using the cheapest plan that provides valid rows and counts."""
        return self.labs if self.is_tallied else self._judge_labs(collapse=True)

    def results(self, *, collapse: bool) -> RuleResults:
        """Validate labs without the orphan check, which avoids having to validate visits."""
        labs_df = cleaning.standardize_labs(self.extracts.labs, self.settings)
        return self._judge(labs_df, lab_result_rules(self.scope, collapse=collapse))

    def visits_inheriting(self, *columns: Column) -> RuleResults:
        """Validate visits, enriching each with `columns` from its valid patient."""
        visits_df = cleaning.standardize_visits(self.extracts.visits, self.settings)
        return self._judge(
            visits_df, visit_rules(self.births(*columns), self.codes, self.scope)
        )

    def births(self, *extra_cols: Column) -> DataFrame:
        """Build the valid-patient lookup for visits: `_born_at`, `_patient_hash` and `extra_cols`."""
        return self.patients.kept().select(
            *self.scope,
            "patient_id",
            F.col("date_of_birth").alias("_born_at"),
            hash_id(F.col("patient_id")).alias("_patient_hash"),
            *extra_cols,
        )

    def by_keys(self) -> Validation:
        """Return a validation for reports that repeatedly read only IDs and rule outcomes.

        Patients and visits are validated once, eagerly, and materialized without unneeded columns.
        """
        pruned = Validation(self.extracts, self.settings, self.scope)
        pruned.patients = pruned.patients.stored(
            *self.scope, "patient_id", "date_of_birth"
        )
        pruned.visits = pruned.visits.stored(*self.scope, "visit_id")
        return pruned

    def summary(self) -> DataFrame:
        """Count checked rows and violations for each of the ten rules, per non-empty scope."""
        results_by_entity = {
            "patients": self.patients,
            "visits": self.visits,
            "labs": self.labs_in_brief(),
        }
        counts = (
            results.counts(self.scope).withColumn("entity", F.lit(entity))
            for entity, results in results_by_entity.items()
        )
        rule_order = sql_strings(
            f"{entity} {rule}" for entity, rule, _ in STANDARD_RULES
        )
        return reduce(DataFrame.union, counts).selectExpr(
            *self.scope,
            f"int(array_position(array({rule_order}), entity || ' ' || rule)) AS rule_no",
            "entity",
            "rule",
            "severity",
            "rows_checked",
            "violations",
        )

    @contextmanager
    def cached(self) -> Iterator[Validation]:
        """Cache rule results so each row is validated once for all outputs written in the block."""
        with rules.judged_once(self.patients, self.visits, self.labs):
            self.is_tallied = True
            try:
                yield self
            finally:
                self.is_tallied = False

    def _judge(self, rows: DataFrame, rule_chain: Sequence[Rule]) -> RuleResults:
        results = apply_rules(rows, rule_chain)
        self.planned.append(results)
        return results

    def _judge_labs(self, collapse: bool) -> RuleResults:
        labs_df = cleaning.standardize_labs(self.extracts.labs, self.settings)
        visit_lookup_df = build_visit_lookup(self.visits, self.settings, self.scope)
        return self._judge(
            labs_df, lab_rules(visit_lookup_df, self.scope, collapse=collapse)
        )


def validate(
    spark: SparkSession, input_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> Validation:
    """Create a lazy `Validation` for the extracts in `input_dir`."""
    return Validation(read_extracts(spark, input_dir), settings)
