-- needs: completed_visits, labs_per_visit
SELECT patient_id_hash, episode_no, min(visit_date) AS started_at, max(visit_date) AS ended_at,
       count(*) AS visits, count(DISTINCT provider_id) AS providers, sum(lab_count)::bigint AS labs,
       first(icd_code ORDER BY visit_date, visit_id) AS first_icd_code
FROM (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30)
              OVER (PARTITION BY patient_id_hash ORDER BY visit_date, visit_id) AS episode_no
    FROM (
        SELECT *, visit_day - lag(visit_day)
                  OVER (PARTITION BY patient_id_hash ORDER BY visit_date, visit_id) AS gap
        FROM completed_visits JOIN labs_per_visit USING (visit_id)
    )
)
GROUP BY ALL
