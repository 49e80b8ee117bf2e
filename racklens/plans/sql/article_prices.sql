SELECT product_id, scrapy_datetime,
    dense_rank() OVER (ORDER BY scrapy_datetime) AS snapshot_no,
    min(product_price) AS price,
    min(product_price) FILTER (product_price > 0) AS positive_price
FROM catalog_history
GROUP BY product_id, scrapy_datetime
