SELECT $present(visit_id) AS visit_id, $present(test_name) AS test_name,
       $present(test_value) AS test_value, received_at
FROM raw_labs
