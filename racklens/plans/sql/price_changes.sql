-- uses: article_prices
SELECT product_id, scrapy_datetime, lag(scrapy_datetime) OVER timeline AS previous_datetime,
    lag(price) OVER timeline AS old_price, price AS new_price,
    new_price / nullif(old_price, 0) AS price_ratio
FROM article_prices
WHERE price IS NOT NULL
WINDOW timeline AS (PARTITION BY product_id ORDER BY snapshot_no)
QUALIFY old_price <> new_price
