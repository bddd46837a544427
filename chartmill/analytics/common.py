"""Constants and helpers shared by reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.parsing import prevent_inlining, parse_number
from chartmill.functions.text import normalize_code
from chartmill.plans.star import StarSchema

COMPLETED = "COMPLETED"
MISSED = ("CANCELLED", "NO SHOW")

# The binary patient hash is half the size of the hex string, which helps reports that shuffle it
# more than once.
PATIENT_HASH_TO_BINARY = "unhex(patient_id_hash) AS patient"
PATIENT_HASH_TO_HEX = "lower(hex(patient)) AS patient_id_hash"


def has_status(*statuses: str) -> Column:
    """Check if the visit status is in `statuses`, ignoring case and padding; null if missing."""
    return normalize_code("visit_status").isin(*statuses)


def completed_visits(visits: DataFrame) -> DataFrame:
    """Filter to completed visits with a valid patient."""
    return visits.filter(F.isnotnull("patient_id_hash") & has_status(COMPLETED))


def numeric_results(labs: DataFrame) -> DataFrame:
    """Filter to numeric lab results and add the parsed number as `result_value`."""
    parsed = labs.withColumn(
        "result_value", prevent_inlining(parse_number(F.col("test_value")))
    )
    return parsed.filter("result_value IS NOT NULL")


def build_icd_lookup(dim_icd: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ICD code, taking the minimum of each column, to avoid join fan-out."""
    return dim_icd.groupBy("icd_code").agg(
        *(F.min(name).alias(name) for name in columns)
    )


def visits_with_demographics(star: StarSchema) -> DataFrame:
    """Return valid visits with the patient's normalised `gender` and `age_years` at the visit."""
    dob_col = "_person.date_of_birth"
    before_birthday = (
        f"(month(visit_date), day(visit_date)) < (month({dob_col}), day({dob_col}))"
    )
    age = F.expr(f"year(visit_date) - year({dob_col}) - int({before_birthday})")
    demographics = {"gender": normalize_code("_person.gender"), "age_years": age}
    return star.visits_with_patient().withColumns(demographics).drop("_person")
