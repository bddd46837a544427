-- needs: valid_visits, valid_patients
SELECT visit_id, hits[1] AS has_id, hits[2] AS has_first_name, hits[3] AS has_last_name
FROM (
    SELECT visit_id, list_transform([$strip(patient_id), first_name, last_name], lambda term:
        CASE WHEN term != '' AND contains(lower(reason_for_visit), lower(term))
             THEN regexp_matches(
                 lower(reason_for_visit),
                 '(^|[^\pL\p{Nd}])' || regexp_escape(lower(term)) || '($|[^\pL\p{Nd}])'
             ) ELSE false END) AS hits
    FROM valid_visits LEFT JOIN valid_patients USING (patient_id)
)
WHERE true IN hits
