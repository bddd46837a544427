-- needs: fact_visit
SELECT CASE grouping(location, visit_month) WHEN 0 THEN 'month' WHEN 1 THEN 'location'
            ELSE 'currency' END AS rollup_level,
       currency, location, visit_month, count(*) AS visits,
       count(*) - count(amount) AS unpriced_visits, sum(IF(amount > 0, amount, 0)) AS charges,
       sum(IF(amount < 0, amount, 0)) AS refunds
FROM (
    SELECT $code(currency) AS currency, location, billable_amount AS amount,
           date_trunc('month', visit_date)::date AS visit_month
    FROM fact_visit
)
GROUP BY currency, ROLLUP (location, visit_month)
