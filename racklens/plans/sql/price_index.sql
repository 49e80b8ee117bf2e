-- uses: article_prices
WITH links AS (
    SELECT p.scrapy_datetime, count(p.positive_price / earlier.positive_price) AS n_matched,
        coalesce(geomean(p.positive_price / earlier.positive_price), 1) AS link
    FROM article_prices p
    LEFT JOIN article_prices earlier
        ON earlier.product_id = p.product_id AND earlier.snapshot_no = p.snapshot_no - 1
    GROUP BY p.scrapy_datetime
)
SELECT *, 100 * product(link) OVER (ORDER BY scrapy_datetime) AS index_value FROM links
