-- uses: clean_catalog
WITH stored AS (
    SELECT * FROM catalog_history
    UNION ALL
    SELECT * FROM clean_catalog
    UNION ALL
    SELECT * FROM clean_catalog
    WHERE scrapy_datetime = (SELECT max(scrapy_datetime) FROM clean_catalog)
)
SELECT scrapy_datetime, count(*) AS n_rows, count(DISTINCT stored) AS n_distinct_rows,
    count(DISTINCT product_id) AS n_articles, count(product_price) AS n_priced,
    sum(product_price) AS price_sum
FROM stored
GROUP BY scrapy_datetime
