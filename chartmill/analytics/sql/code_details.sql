-- needs: dim_icd
SELECT icd_code, min(icd_description) AS icd_description, min(chapter) AS chapter
FROM dim_icd
GROUP BY ALL
