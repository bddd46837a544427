SELECT *, $code(icd_code) AS normal_code
FROM (
    SELECT $present(visit_id) AS visit_id, $present(patient_id) AS patient_id,
           $present(provider_id) AS provider_id, $moment(visit_date) AS visit_date,
           $present(location) AS location, $present(reason_for_visit) AS reason_for_visit,
           $present(icd_code) AS icd_code, $present(visit_status) AS visit_status,
           $number(billable_amount) AS billable_amount, $present(currency) AS currency,
           $present(follow_up_date) AS follow_up_date, received_at
    FROM raw_visits
)
