-- uses: article_prices
WITH lives AS (
    SELECT product_id, unnest(generate_series(min(snapshot_no), max(snapshot_no))) AS snapshot_no
    FROM article_prices
    GROUP BY product_id
)
SELECT product_id, s.scrapy_datetime,
    last_value(price IGNORE NULLS) OVER timeline AS price,
    max(p.scrapy_datetime) FILTER (p.price IS NOT NULL) OVER timeline AS price_datetime,
    p.scrapy_datetime IS NOT NULL AS is_present
FROM lives
JOIN (SELECT DISTINCT snapshot_no, scrapy_datetime FROM article_prices) s USING (snapshot_no)
LEFT JOIN article_prices p USING (product_id, snapshot_no)
WINDOW timeline AS (PARTITION BY product_id ORDER BY snapshot_no)
