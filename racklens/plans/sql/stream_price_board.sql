SELECT scrapy_datetime, fit, count(*) AS n_rows, median(product_price) AS median_price
FROM (SELECT DISTINCT * FROM catalog_history)
GROUP BY scrapy_datetime, fit
