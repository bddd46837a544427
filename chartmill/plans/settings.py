"""Configuration for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from chartmill.functions.parsing import DATE_FORMATS, validate_date_formats

# Sentinel `effective_to` date for current dimension rows.
END_OF_TIME = date(2262, 4, 11)


@dataclass(frozen=True)
class RunSettings:
    """Settings for cleaning, validating and pseudonymizing extracts.

    Attributes:
        run_time: Reference time for all rules and effective dates. It is never read from the
            system clock, so runs are reproducible. Scheduled runs pass their own value.
        mask_names: Reduce patient names to their initials in the curated tables.
        hash_ids: Replace `patient_id` with `patient_id_hash` in the curated tables.
        date_formats: Accepted date formats, in order of preference.
        compat: Match the legacy single-machine job, which converted missing names and codes to
            the string "nan" and nulled dates outside the years 1677 to 2262.
    """

    run_time: datetime = datetime(2026, 1, 5)
    mask_names: bool = True
    hash_ids: bool = True
    date_formats: tuple[str, ...] = DATE_FORMATS
    compat: bool = False

    def __post_init__(self) -> None:
        validate_date_formats(self.date_formats)

    @property
    def patient_key(self) -> str:
        """The column that identifies a patient in the curated tables."""
        return "patient_id_hash" if self.hash_ids else "patient_id"


DEFAULT_SETTINGS = RunSettings()
