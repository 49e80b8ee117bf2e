-- uses: article_prices
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY snapshot_no)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY snapshot_no) AS island
    FROM article_prices
    WHERE price IS NOT NULL
), periods AS (
    SELECT product_id, price, min(scrapy_datetime) AS valid_from, count(*) AS n_snapshots
    FROM islands
    GROUP BY product_id, price, island
)
SELECT product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    price, n_snapshots
FROM periods
