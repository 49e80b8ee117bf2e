-- uses: article_prices
WITH seen AS (
    SELECT *,
        snapshot_no - row_number() OVER (PARTITION BY product_id ORDER BY snapshot_no) AS spell,
        arg_min(positive_price, snapshot_no) OVER (PARTITION BY product_id) AS launch_price,
        snapshot_no = max(snapshot_no) OVER () AS is_newest
    FROM article_prices
)
SELECT product_id, min(scrapy_datetime) AS first_seen, max(scrapy_datetime) AS last_seen,
    count(*) AS n_snapshots, count(DISTINCT spell) AS n_spells, bool_or(is_newest) AS is_active,
    launch_price, min(positive_price) AS lowest_price,
    min(scrapy_datetime) FILTER (positive_price < launch_price) AS first_markdown
FROM seen
GROUP BY product_id, launch_price
