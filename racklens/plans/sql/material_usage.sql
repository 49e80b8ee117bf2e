SELECT scrapy_datetime, material, count(DISTINCT product_id) AS n_articles,
    avg(share) AS mean_share, max(share) AS max_share
FROM (SELECT DISTINCT * FROM catalog_history)
UNPIVOT (share FOR material IN (cotton, polyester, elastane, elasterell))
WHERE share > 0
GROUP BY scrapy_datetime, material
