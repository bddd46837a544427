-- needs: fact_visit
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY icd_code) AS patients
    FROM (
        SELECT DISTINCT patient_id_hash, icd_code
        FROM fact_visit
        WHERE icd_valid_flag AND patient_id_hash IS NOT NULL
    )
)
SELECT a.icd_code AS code_a, b.icd_code AS code_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id_hash) FROM holdings) / (a.patients * b.patients)
       AS lift
FROM holdings a JOIN holdings b ON a.patient_id_hash = b.patient_id_hash AND a.icd_code < b.icd_code
GROUP BY a.icd_code, b.icd_code, a.patients, b.patients
HAVING count(*) >= 3
