SELECT suite_number, suite_type_id, suite_status FROM suite ORDER BY suite_number LIMIT 2
