"""The star schema: three dimensions, two facts and two metric tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill import files
from chartmill.functions.privacy import hash_id, mask_name
from chartmill.layout import CURATED, EXTRA_PREFIX, LABS, TABLE_KEYS
from chartmill.operators.columns import SchemaError, strip_column_prefix
from chartmill.operators.joins import lookup
from chartmill.operators.rules import RuleResults, tallied
from chartmill.plans import validation
from chartmill.plans.settings import DEFAULT_SETTINGS, END_OF_TIME, RunSettings
from chartmill.plans.validation import Validation
from chartmill.scratch import new_scratch_dir
from chartmill.session import scale_up_shuffle_partitions
from chartmill.sinks.tables import stored_table, write_tables


def patient_attributes(settings: RunSettings = DEFAULT_SETTINGS) -> list[Column]:
    """Return the curated patient key and attribute columns, hashed and masked per `settings`."""
    key = hash_id(F.col("patient_id")) if settings.hash_ids else F.col("patient_id")
    name_cols = [
        mask_name(F.col(name)).alias(name) if settings.mask_names else F.col(name)
        for name in ("first_name", "last_name")
    ]
    birth_date = F.to_date("date_of_birth").alias("date_of_birth")
    return [key.alias(settings.patient_key), *name_cols, birth_date, F.col("gender")]


def build_patient_dimension(validated: Validation) -> DataFrame:
    """Build the patient dimension, with one row per valid patient effective from the run date."""
    return validated.patients.kept().select(
        *validated.scope,
        *patient_attributes(validated.settings),
        F.lit(validated.settings.run_time.date()).alias("effective_from"),
        F.lit(END_OF_TIME).alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def build_visit_fact(
    visits: RuleResults, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the visit fact table, with one row per valid visit and any extra source columns.

    The hash is joined from valid patients, so it is null for unknown and quarantined patients.
    """
    fact_df = validation.valid_visits(visits)
    if settings.hash_ids:
        fact_df = fact_df.withColumn("patient_id_hash", F.col("_patient_hash")).drop(
            "patient_id"
        )
    return fact_df.drop("_born_at", "_patient_hash")


def build_lab_fact(
    labs: RuleResults, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the fact table of valid labs, replacing any patient ID with the visit's patient key."""
    return (
        labs.kept()
        .drop("patient_id")
        .withColumnRenamed("_patient", settings.patient_key)
    )


def provider_dimension(visits: DataFrame) -> DataFrame:
    """Return the distinct providers in the visit fact table."""
    return visits.select("provider_id").distinct()


def visits_per_provider(visits: DataFrame) -> DataFrame:
    """Count visits per provider, sorted by provider ID."""
    totals_df = visits.groupBy("provider_id").agg(F.count("*").alias("total_visits"))
    return totals_df.orderBy("provider_id")


def visits_per_diagnosis(visits: DataFrame) -> DataFrame:
    """Count visits per ICD code, including invalid codes, sorted by code."""
    totals_df = visits.groupBy("icd_code").agg(F.count("*").alias("diagnosis_count"))
    return totals_df.orderBy("icd_code")


# Tables derived solely from the visit fact table.
VISIT_ROLLUPS = {
    "dim_provider": provider_dimension,
    "provider_metrics": visits_per_provider,
    "diagnosis_metrics": visits_per_diagnosis,
}


class StarSchema:
    """The curated and quarantine tables of a run, each loaded on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self.table(name) for name in names}

    @property
    def dim_patient(self) -> DataFrame:
        """The patient dimension, with one row per valid patient."""
        return self.table("dim_patient")

    @property
    def patient_key(self) -> str:
        """The name of the patient key column."""
        return (
            "patient_id"
            if "patient_id" in self.dim_patient.columns
            else "patient_id_hash"
        )

    @property
    def dim_icd(self) -> DataFrame:
        """The ICD code dimension, which may contain duplicate codes."""
        return self.table("dim_icd")

    @property
    def fact_visit(self) -> DataFrame:
        """The visit fact table, with one row per valid visit."""
        return self.table("fact_visit")

    @property
    def fact_lab(self) -> DataFrame:
        """The lab fact table, with one row per valid visit and test."""
        return self.table("fact_lab")

    def failures(self, entity: str, rule: str) -> DataFrame:
        """Return the `entity` rows quarantined by `rule`."""
        failed_df = self.table(f"{entity}_quarantine").filter(
            F.col("quarantine_rule") == rule
        )
        return failed_df.drop("quarantine_rule", "severity")

    def visits_with_patient(self) -> DataFrame:
        """Return `fact_visit` with the valid patient's birth date and gender as struct `_person`."""
        demographics = F.struct("date_of_birth", "gender").alias("_person")
        patients_df = self.dim_patient.select(self.patient_key, demographics)
        return lookup(self.fact_visit, patients_df, [self.patient_key])

    def labs_of(self, visits: DataFrame) -> DataFrame:
        """Inner join the test names and values of valid labs to the given valid `visits`."""
        return lookup(self._results(), visits, ["visit_id"], "inner")

    def with_lab_count(self, visits: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Add `lab_count` and any `extra_aggs`, computed over valid labs, to valid `visits`."""
        lab_stats_df = (
            self._results()
            .groupBy("visit_id")
            .agg(F.count("*").alias("lab_count"), *extra_aggs)
        )
        return visits.join(lab_stats_df, "visit_id", "left").fillna({"lab_count": 0})

    def _results(self) -> DataFrame:
        """Return the valid labs. Overrides may also include labs that match no valid visit."""
        return self.fact_lab.select(*LABS.columns)


class LazyStarSchema(StarSchema):
    """A star schema whose tables are computed lazily from validated extracts."""

    def __init__(self, validated: Validation) -> None:
        builders = {
            "dim_patient": lambda: build_patient_dimension(validated),
            "dim_icd": lambda: validated.codes,
            "fact_visit": lambda: build_visit_fact(
                validated.visits, validated.settings
            ),
            "fact_lab": lambda: build_lab_fact(
                validated.labs_in_brief(), validated.settings
            ),
            "patients_quarantine": lambda: validation.quarantined_patients(
                validated.patients
            ),
            "visits_quarantine": lambda: validation.quarantined_visits(
                validated.visits
            ),
            "labs_quarantine": lambda: validation.quarantined_labs(validated.labs),
        }

        def build_table(name: str) -> DataFrame:
            if name in VISIT_ROLLUPS:
                return VISIT_ROLLUPS[name](self.fact_visit)
            return strip_column_prefix(builders[name](), EXTRA_PREFIX)

        super().__init__(build_table)
        self._checked = validated

    def failures(self, entity: str, rule: str) -> DataFrame:
        """Return the rows quarantined by `rule`, running only the lab checks that it requires."""
        if entity != LABS.name:
            return super().failures(entity, rule)
        if rule == validation.ORPHAN_VISIT_ID:
            return self._checked.labs_in_brief().failing(rule).drop("_patient")
        return self._checked.results(collapse=False).failing(rule)

    def visits_with_patient(self) -> DataFrame:
        """Return `fact_visit` with the `_person` struct, reusing the patient join in validation."""
        demographics = F.expr(
            "struct(date(date_of_birth) AS date_of_birth, gender) AS _person"
        )
        return build_visit_fact(
            self._checked.visits_inheriting(demographics), self._checked.settings
        )

    def _results(self) -> DataFrame:
        """Return labs without the orphan check, so that visits are validated only once.

        The caller's join to valid visits removes the orphans.
        """
        return self._checked.results(collapse=True).kept().select(*LABS.columns)


def has_star_schema(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains pipeline output rather than raw extracts."""
    return files.exists(spark, f"{folder}/{CURATED}")


def read_star_schema(spark: SparkSession, output_dir: str) -> StarSchema:
    """Read the tables in `output_dir`, including changes merged since they were written."""
    scale_up_shuffle_partitions(
        spark, files.get_size_bytes(spark, f"{output_dir}/{CURATED}")
    )
    return StarSchema(lambda name: stored_table(spark, output_dir, name).read())


def store_tables(
    validated: Validation, output_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Overwrite the named tables in `output_dir` and return them, validating each row only once."""
    star = LazyStarSchema(validated)
    if len(names) > 1:
        with validated.cached():
            return write_tables(star.tables(names), output_dir)
    validated.is_tallied = True
    tables = star.tables(names)
    with tallied(*validated.planned):
        return write_tables(tables, output_dir)


def write_missing_tables(validated: Validation, output_dir: str, *names: str) -> None:
    """Write `fact_visit` and the named tables, skipping any that already exist in `output_dir`."""
    spark = validated.codes.sparkSession
    required = ("fact_visit", *names)
    missing = [
        name for name in required if not stored_table(spark, output_dir, name).exists()
    ]
    base_tables = [name for name in missing if name not in VISIT_ROLLUPS]
    store_tables(validated, output_dir, base_tables)
    fact_table = stored_table(spark, output_dir, "fact_visit")
    rollups = {
        name: VISIT_ROLLUPS[name](fact_table.snapshot())
        for name in missing
        if name not in base_tables
    }
    write_tables(rollups, output_dir)


def load_star_schema(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> StarSchema:
    """Read the star schema stored in `folder`, or build it lazily from the raw extracts there.

    Reports accept either kind of folder. Using pipeline output avoids rerunning validation.
    """
    if has_star_schema(spark, folder):
        return read_star_schema(spark, folder)
    return LazyStarSchema(validation.validate(spark, folder, settings))


def load_pseudonymized_star_schema(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> StarSchema:
    """Like `load_star_schema`, but raise `SchemaError` unless patient IDs are hashed."""
    star = load_star_schema(spark, folder, settings)
    has_raw_ids = (
        has_star_schema(spark, folder)
        and "patient_id_hash" not in star.fact_visit.columns
    )
    if has_raw_ids or not settings.hash_ids:
        raise SchemaError(
            "This job works on hashed patient ids, and cannot keep the raw ones."
        )
    return star


def materialize_star_schema(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    names: Collection[str] = TABLE_KEYS,
) -> StarSchema:
    """Like `load_star_schema`, but write tables built from raw extracts to a scratch directory.

    Use this in jobs that read many tables, so that the extracts are validated only once.
    """
    if has_star_schema(spark, folder):
        return read_star_schema(spark, folder)
    validated = validation.validate(spark, folder, settings)
    return StarSchema(
        store_tables(validated, new_scratch_dir(spark, "star"), names).__getitem__
    )
