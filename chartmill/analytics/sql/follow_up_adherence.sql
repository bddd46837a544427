-- needs: completed_visits
SELECT p.visit_id, p.patient_id_hash, due_date, v.visit_id AS follow_up_visit_id,
       (v.visit_day - due_date)::int AS days_late,
       CASE WHEN v.visit_id IS NOT NULL THEN 'KEPT'
            WHEN due_date + 3 >= DATE '2026-01-05' THEN 'PENDING' ELSE 'MISSED' END AS outcome
FROM (SELECT *, ($moment(follow_up_date))::date AS due_date FROM completed_visits) p
LEFT JOIN completed_visits v
       ON p.patient_id_hash = v.patient_id_hash AND v.visit_day > p.visit_day
      AND v.visit_day BETWEEN due_date - 3 AND due_date + 3
WHERE due_date > p.visit_day
QUALIFY row_number() OVER (PARTITION BY p.visit_id ORDER BY v.visit_date, v.visit_id) = 1
