-- needs: visit_star_view
SELECT grouping(visit_year, age_band, gender, chapter)::int AS rolled_up, visit_year, age_band,
       gender, chapter, count(*) AS visits, count(DISTINCT patient_id_hash) AS patients,
       count(DISTINCT provider_id) AS providers
FROM (
    SELECT *, year(visit_date)::int AS visit_year,
           CASE WHEN age_years >= 65 THEN '65+' WHEN age_years >= 40 THEN '40-64'
                WHEN age_years >= 18 THEN '18-39' WHEN age_years >= 0 THEN '0-17' END AS age_band
    FROM visit_star_view
)
GROUP BY CUBE (visit_year, age_band, gender, chapter)
HAVING count(*) > 0
