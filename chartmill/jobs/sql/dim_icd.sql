SELECT $code(code) AS icd_code, icd_description, chapter
FROM (
    SELECT $present(diagnosis_code) AS code, $present(description) AS icd_description,
           $present(chapter) AS chapter
    FROM raw_icd
)
