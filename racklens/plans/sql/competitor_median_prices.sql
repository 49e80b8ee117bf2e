WITH prices AS (
    SELECT true AS is_main, scrapy_datetime, fit, product_price AS price
    FROM (SELECT DISTINCT * FROM catalog_history)
    UNION ALL
    SELECT false, scrapy_datetime, replace(lower(fit), ' ', '_'),
        try_cast(regexp_extract(replace(product_price, ',', ''), '\d+(\.\d+)?') AS DOUBLE)
    FROM (SELECT DISTINCT * FROM rival_listings)
)
SELECT scrapy_datetime, fit,
    count(*) FILTER (is_main) AS n_main, count(*) FILTER (NOT is_main) AS n_rival,
    median(price) FILTER (is_main) AS main_median,
    median(price) FILTER (NOT is_main) AS rival_median,
    median(price) AS market_median
FROM prices
WHERE price IS NOT NULL
GROUP BY scrapy_datetime, fit
