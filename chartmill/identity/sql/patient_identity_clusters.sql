-- needs: valid_patients
WITH RECURSIVE named AS (
    SELECT * FROM valid_patients WHERE first_name != '' AND last_name != ''
), links AS (
    SELECT a, b
    FROM (
        SELECT p.patient_id_hash AS a, q.patient_id_hash AS b,
               IF(p.first_name = q.first_name, p.last_name, p.first_name) AS x,
               IF(p.first_name = q.first_name, q.last_name, q.first_name) AS y
        FROM named p JOIN named q ON p.born_at::date = q.born_at::date
        WHERE p.first_name = q.first_name OR p.last_name = q.last_name
    )
    -- One edit in code points; DuckDB's own edit distance counts bytes.
    WHERE a != b AND len(list_filter(range(length(x) + 1), lambda i:
        left(x, i) = left(y, i) AND (substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
                                     OR substr(x, i + 1) = substr(y, i + 2)))) > 0
), reach AS (
    SELECT patient_id_hash, patient_id_hash AS other FROM valid_patients
    UNION
    SELECT patient_id_hash, b FROM reach JOIN links ON other = a
)
SELECT patient_id_hash, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
