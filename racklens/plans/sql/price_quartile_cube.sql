-- uses: attach_category
SELECT scrapy_datetime,
    CASE grouping(product_category, fit)
        WHEN 0 THEN 'category_fit' WHEN 1 THEN 'category' WHEN 2 THEN 'fit' ELSE 'all'
    END AS grouped_by,
    product_category, fit, count(*) AS n_priced,
    min(product_price) AS min_price,
    quantile_cont(product_price, 0.25) AS q1_price,
    median(product_price) AS median_price,
    quantile_cont(product_price, 0.75) AS q3_price,
    max(product_price) AS max_price
FROM attach_category
WHERE product_price IS NOT NULL
GROUP BY scrapy_datetime, CUBE (product_category, fit)
