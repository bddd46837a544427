-- needs: fact_visit, code_details
SELECT location, visit_quarter,
       (row_number() OVER (
           PARTITION BY location, visit_quarter ORDER BY visits DESC, icd_code))::int
       AS place,
       icd_code, icd_description, visits,
       visits / sum(visits) OVER (PARTITION BY location, visit_quarter) AS share
FROM (
    SELECT location, date_trunc('quarter', visit_date)::date AS visit_quarter, icd_code,
           count(*) AS visits
    FROM fact_visit
    WHERE icd_valid_flag
    GROUP BY ALL
)
JOIN code_details USING (icd_code)
QUALIFY place <= 5
