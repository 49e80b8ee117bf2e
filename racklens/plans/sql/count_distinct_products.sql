SELECT scrapy_datetime, count(*) AS n_rows,
    count(DISTINCT product_id) + max((product_id IS NULL)::INT) AS n_products
FROM raw_details
GROUP BY scrapy_datetime
