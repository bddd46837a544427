"""Jobs that keep the curated and quarantine tables encrypted at rest, with no plaintext copy."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chartmill.jobs.batch import key_or_trial_key
from chartmill.layout import (
    CURATED,
    CURATED_KEYS,
    ENCRYPTED,
    QUARANTINE,
    QUARANTINE_KEYS,
)
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import LazyStarSchema, has_star_schema, read_star_schema
from chartmill.plans.validation import Validation, validate
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.encrypted import EncryptedCopy


def encrypted_export(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    key: bytes | None = None,
) -> DataFrame:
    """Write an encrypted copy of the seven curated tables and return its decrypted `fact_visit`.

    `folder` holds raw extracts or a run's output. Passing a run's output as both `folder` and
    `output_dir` refreshes its encrypted copy from the current tables, including all merged changes.
    """
    key = key_or_trial_key(key, output_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    encrypted_copy = EncryptedCopy(spark, f"{output_dir}/{ENCRYPTED}/{CURATED}", key)
    if has_star_schema(spark, folder):
        encrypted_copy.write(read_star_schema(spark, folder).tables(CURATED_KEYS))
    else:
        _write_encrypted_tables(
            validate(spark, folder, settings), CURATED_KEYS, encrypted_copy
        )
    return encrypted_copy.read()["fact_visit"]


def encrypted_quarantine_rekey(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
    key: bytes | None = None,
    new_key: bytes | None = None,
) -> DataFrame:
    """Encrypt the unmasked quarantine tables, then write a copy re-encrypted with a new key.

    Returns the quarantined patients, decrypted with `new_key`.
    """
    key = key_or_trial_key(key, output_dir)
    new_key = key_or_trial_key(new_key, output_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/{ENCRYPTED}"
    original_copy = EncryptedCopy(spark, f"{folder}/{QUARANTINE}", key)
    rekeyed_copy = EncryptedCopy(spark, f"{folder}/{QUARANTINE}_rekeyed", new_key)
    _write_encrypted_tables(
        validate(spark, input_dir, settings), QUARANTINE_KEYS, original_copy
    )
    original_copy.copy_to(rekeyed_copy)
    return rekeyed_copy.read()["patients_quarantine"]


def _write_encrypted_tables(
    validation: Validation, table_names: Iterable[str], encrypted_copy: EncryptedCopy
) -> None:
    with validation.cached():
        encrypted_copy.write(LazyStarSchema(validation).tables(table_names))
