"""Registry of jobs and reports that can be run by name. Each takes a SparkSession and a path."""

from __future__ import annotations

from chartmill.analytics import diagnoses, follow_ups, labs, patients, providers, visits
from chartmill.auditing import logs
from chartmill.identity import clusters, disclosure, linkage
from chartmill.intake import deliveries, workbooks
from chartmill.jobs import batch, encryption, spreadsheets, tables
from chartmill.maintenance import (
    backup,
    code_notices,
    corrections,
    loads,
    patient_history,
)
from chartmill.models import (
    charges,
    diagnosis_codes,
    lab_names,
    missed_visits,
    segments,
)
from chartmill.quality import (
    code_repair,
    integrity,
    profiling,
    quarantine_review,
    rule_reports,
)
from chartmill.streaming import (
    daily_volume,
    lab_matching,
    patient_upsert,
    visit_validation,
    workbook_intake,
)

_JOB_FUNCTIONS = (
    batch.emr_batch_run,
    batch.audit_trail,
    batch.identified_export,
    batch.site_date_formats_run,
    batch.batch_run_restart,
    encryption.encrypted_export,
    encryption.encrypted_quarantine_rekey,
    spreadsheets.spreadsheet_export,
    tables.normalize_nulls,
    tables.clean_patients,
    tables.clean_visits,
    tables.clean_labs,
    tables.validation_summary,
    tables.validation_summary_compat,
    tables.patients_quarantine,
    tables.visits_quarantine,
    tables.labs_quarantine,
    tables.dim_patient,
    tables.dim_provider,
    tables.dim_icd,
    tables.fact_visit,
    tables.fact_lab,
    tables.provider_metrics,
    tables.diagnosis_metrics,
    deliveries.list_sheets,
    deliveries.detect_embedded_csv,
    deliveries.parse_embedded_csv,
    deliveries.sheet_header_check,
    deliveries.resolve_code_column,
    deliveries.infer_column_types,
    deliveries.typed_sheet_load,
    deliveries.delivery_batch_run,
    workbooks.workbook_cells,
    workbooks.workbook_intake_check,
    workbooks.workbook_ingest,
    workbooks.workbook_validation_summary,
    workbooks.workbook_batch_run,
    workbooks.workbook_extra_columns,
    code_repair.invalid_code_candidates,
    profiling.datatype_check,
    profiling.date_format_profile,
    profiling.column_profile,
    profiling.frequent_keys,
    quarantine_review.orphan_visits,
    quarantine_review.orphan_lab_causes,
    quarantine_review.duplicate_key_review,
    quarantine_review.quarantine_review_sample,
    rule_reports.custom_rule_chain,
    rule_reports.independent_rule_report,
    rule_reports.site_quality_scorecard,
    integrity.star_integrity_check,
    logs.audit_log_load,
    logs.audit_run_summary,
    logs.audit_rule_trend,
    clusters.patient_identity_clusters,
    disclosure.identifier_leak_scan,
    disclosure.redacted_visit_reasons,
    disclosure.reidentification_risk,
    disclosure.generalized_birth_dates,
    linkage.probabilistic_patient_linkage,
    code_notices.code_revalidation,
    corrections.visit_corrections_upsert,
    corrections.quarantine_reprocess,
    corrections.provider_metrics_refresh,
    corrections.star_corrections_refresh,
    backup.encrypted_star_backup,
    loads.incremental_batch_run,
    patient_history.patient_history_merge,
    patient_history.visit_patient_version,
    patient_history.extract_change_summary,
    daily_volume.stream_daily_volume,
    lab_matching.stream_lab_visit_match,
    patient_upsert.stream_patient_upsert,
    visit_validation.stream_visit_validation,
    workbook_intake.stream_workbook_intake,
    diagnoses.top_diagnoses_by_location,
    diagnoses.diagnosis_pairs,
    follow_ups.follow_up_adherence,
    follow_ups.follow_up_chains,
    labs.lab_use_by_diagnosis,
    labs.lab_positivity_weekly,
    labs.lab_value_stats,
    labs.lab_value_change,
    labs.implausible_lab_values,
    labs.approx_lab_quantiles,
    patients.patient_summary,
    patients.patient_cohort_retention,
    patients.care_episodes,
    providers.provider_scorecard,
    providers.return_visits_72h,
    visits.visit_star_view,
    visits.visit_cube,
    visits.location_daily_volume,
    visits.billing_rollup,
    visits.approx_distinct_patients,
    charges.charge_model,
    diagnosis_codes.diagnosis_code_model,
    lab_names.lab_name_harmonization,
    missed_visits.missed_visit_model,
    segments.patient_segments,
)

JOBS = {function.__name__: function for function in _JOB_FUNCTIONS}
