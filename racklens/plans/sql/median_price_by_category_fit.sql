-- uses: attach_category
SELECT scrapy_datetime, product_category, fit, count(*) AS n_rows,
    median(product_price) AS median_price
FROM attach_category
GROUP BY scrapy_datetime, product_category, fit
