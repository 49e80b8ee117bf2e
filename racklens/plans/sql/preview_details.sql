SELECT * FROM raw_details ORDER BY row_no LIMIT 5
