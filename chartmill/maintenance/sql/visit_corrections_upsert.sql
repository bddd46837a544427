-- needs: fact_visit, valid_patients, dim_icd
WITH cleaned AS (
    SELECT $present(visit_id) AS visit_id, $present(patient_id) AS patient_id,
           $present(provider_id) AS provider_id, $moment(visit_date) AS visit_date,
           $present(location) AS location, $present(reason_for_visit) AS reason_for_visit,
           $present(icd_code) AS icd_code, $present(visit_status) AS visit_status,
           $number(billable_amount) AS billable_amount, $present(currency) AS currency,
           $present(follow_up_date) AS follow_up_date, received_at, correction_id
    FROM visit_corrections
), winners AS (
    SELECT c.* EXCLUDE (patient_id, correction_id) REPLACE ($code(c.icd_code) AS icd_code),
           coalesce($code(c.icd_code) IN (SELECT icd_code FROM dim_icd), false) AS icd_valid_flag,
           patient_id_hash, correction_id
    FROM cleaned c LEFT JOIN valid_patients p ON c.patient_id = p.patient_id
    WHERE visit_id IS NOT NULL AND c.patient_id IS NOT NULL AND provider_id IS NOT NULL
      AND visit_date >= coalesce(born_at, visit_date)
    QUALIFY row_number() OVER (
        PARTITION BY visit_id ORDER BY received_at DESC, correction_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM fact_visit WHERE visit_id NOT IN (SELECT visit_id FROM winners)
