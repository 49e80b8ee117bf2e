SELECT scrapy_datetime, count(*) AS n_rows, count(product_price) AS n_priced,
    median(product_price) AS median_price
FROM (SELECT DISTINCT * FROM catalog_history)
GROUP BY scrapy_datetime
