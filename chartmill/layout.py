"""Schemas of the four source entities, and the keys and paths of a run's output tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """A source record type, delivered as an extract table or as a workbook sheet."""

    name: str
    table: str
    sheet: str
    columns: tuple[str, ...]
    required: tuple[str, ...]


PATIENTS = Entity(
    name="patients",
    table="raw_patients",
    sheet="Patient Data",
    columns=("patient_id", "first_name", "last_name", "date_of_birth", "gender"),
    required=("patient_id", "first_name", "last_name", "date_of_birth", "gender"),
)
VISITS = Entity(
    name="visits",
    table="raw_visits",
    sheet="Visit Data",
    columns=(
        "visit_id",
        "patient_id",
        "provider_id",
        "visit_date",
        "location",
        "reason_for_visit",
        "icd_code",
        "visit_status",
        "billable_amount",
        "currency",
        "follow_up_date",
    ),
    required=("visit_id", "patient_id", "provider_id", "visit_date", "icd_code"),
)
LABS = Entity(
    name="labs",
    table="raw_labs",
    sheet="Lab Results",
    columns=("visit_id", "test_name", "test_value"),
    required=("visit_id", "test_name", "test_value"),
)
ICD = Entity(
    name="icd",
    table="raw_icd",
    sheet="Icd_reference",
    columns=("code", "description"),
    required=("code",),
)
ENTITIES = (PATIENTS, VISITS, LABS, ICD)

# Accepted aliases for the code column of an ICD code list, in order of preference.
CODE_COLUMN_NAMES = (
    "code",
    "icd",
    "icd_code",
    "icd10",
    "diagnosis_code",
    "diag_code",
    "diagnosis",
)

# IDs stay strings even when they look numeric, because leading zeros are significant.
ID_COLUMNS = ("patient_id", "visit_id", "provider_id")

# Site-specific columns carry this prefix during validation, so name collisions can't affect rules.
EXTRA_PREFIX = "extra:"
# Identifying or derived column names that site-specific columns may not use in the star schema.
RESERVED_NAMES = (
    "patient_id",
    "first_name",
    "last_name",
    "patient_id_hash",
    "icd_code",
    "icd_description",
    "icd_valid_flag",
)

CURATED = "curated"
QUARANTINE = "quarantine"
ENCRYPTED = "encrypted"
AUDIT = "audit"

# Output tables of a batch run, mapped to the merge keys used for incremental changes.
CURATED_KEYS = {
    "dim_patient": ("patient_id_hash",),
    "dim_provider": ("provider_id",),
    "dim_icd": ("icd_code",),
    "fact_visit": ("visit_id",),
    "fact_lab": ("visit_id", "test_name"),
    "provider_metrics": ("provider_id",),
    "diagnosis_metrics": ("icd_code",),
}
QUARANTINE_KEYS = {
    "patients_quarantine": ("patient_id",),
    "visits_quarantine": ("visit_id",),
    "labs_quarantine": ("visit_id", "test_name", "test_value"),
}
TABLE_KEYS = CURATED_KEYS | QUARANTINE_KEYS


def get_column_aliases(column: str) -> tuple[str, ...]:
    """Return the accepted source header names for `column`, in order of preference."""
    return CODE_COLUMN_NAMES if column == "code" else (column,)


def get_table_layer(table: str) -> str:
    """Return the layer of `table`. Quarantined rows are unmasked, so they are stored separately."""
    return QUARANTINE if table.endswith("_quarantine") else CURATED


def table_path(output_dir: str, table: str) -> str:
    """Return the path of `table` within a run's output directory."""
    return f"{output_dir}/{get_table_layer(table)}/{table}"
