-- uses: article_prices
WITH seen AS (
    SELECT *, lag(snapshot_no) OVER timeline AS before, lead(snapshot_no) OVER timeline AS after
    FROM article_prices
    WINDOW timeline AS (PARTITION BY product_id ORDER BY snapshot_no)
), gone AS (
    SELECT snapshot_no + 1 AS next_no, count(*) AS n
    FROM seen
    WHERE after IS DISTINCT FROM snapshot_no + 1
    GROUP BY snapshot_no
)
SELECT scrapy_datetime, count(*) AS n_articles,
    count(*) FILTER (before IS NULL) AS n_new,
    count(*) FILTER (before = snapshot_no - 1) AS n_kept,
    count(*) FILTER (before < snapshot_no - 1) AS n_returned,
    coalesce(max(gone.n), 0) AS n_gone
FROM seen LEFT JOIN gone ON next_no = snapshot_no
GROUP BY scrapy_datetime
