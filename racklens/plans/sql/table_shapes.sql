SELECT 'raw_listings' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE raw_listings))::INT AS n_columns,
    count(DISTINCT t) AS n_distinct_rows,
    (SELECT count(*) FROM raw_listings WHERE COLUMNS(*) IS NULL) AS n_empty_rows
FROM raw_listings t
UNION ALL
SELECT 'raw_swatches' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE raw_swatches))::INT AS n_columns,
    count(DISTINCT t) AS n_distinct_rows,
    (SELECT count(*) FROM raw_swatches WHERE COLUMNS(*) IS NULL) AS n_empty_rows
FROM raw_swatches t
UNION ALL
SELECT 'raw_details' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE raw_details))::INT AS n_columns,
    count(DISTINCT t) AS n_distinct_rows,
    (SELECT count(*) FROM raw_details WHERE COLUMNS(* EXCLUDE row_no) IS NULL) AS n_empty_rows
FROM raw_details t
UNION ALL
SELECT 'catalog_history' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE catalog_history))::INT AS n_columns,
    count(DISTINCT t) AS n_distinct_rows,
    (SELECT count(*) FROM catalog_history WHERE COLUMNS(*) IS NULL) AS n_empty_rows
FROM catalog_history t
