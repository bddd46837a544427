-- needs: normalize_nulls
SELECT * REPLACE ($upper(test_name) AS test_name) FROM normalize_nulls
