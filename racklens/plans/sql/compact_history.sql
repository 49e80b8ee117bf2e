SELECT scrapy_datetime, count(*) AS rows_before, count(DISTINCT h) AS rows_after,
    count(*) - count(DISTINCT h) AS rows_removed, count(DISTINCT product_id) AS n_articles
FROM catalog_history h
GROUP BY scrapy_datetime
