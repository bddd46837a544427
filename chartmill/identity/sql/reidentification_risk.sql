-- needs: dim_patient
SELECT attribute_set, group_size, count(*) AS group_count, group_size * count(*) AS patients,
       group_size * count(*) / (SELECT count(*) FROM dim_patient) AS share
FROM (
    SELECT 'initials_birth_date' AS attribute_set, count(*) AS group_size
    FROM dim_patient
    GROUP BY first_name, last_name, date_of_birth, gender
    UNION ALL SELECT 'birth_date', count(*) FROM dim_patient GROUP BY date_of_birth, gender
    UNION ALL SELECT 'birth_year', count(*) FROM dim_patient GROUP BY year(date_of_birth), gender
)
GROUP BY attribute_set, group_size
