-- needs: fact_visit, fact_lab
SELECT icd_code, test_name, tested_visits, code_visits, tested_visits / code_visits AS order_rate,
       tested_visits / code_visits / (sum(tested_visits) OVER (PARTITION BY test_name) / all_visits)
       AS lift
FROM (
    SELECT icd_code, test_name, code_visits, all_visits, count(*) AS tested_visits
    FROM (
        SELECT visit_id, icd_code, count(*) OVER (PARTITION BY icd_code) AS code_visits,
               count(*) OVER () AS all_visits
        FROM fact_visit
        WHERE icd_valid_flag
    )
    JOIN fact_lab USING (visit_id)
    GROUP BY ALL
)
