WITH bands AS (
    SELECT scrapy_datetime, fit, floor(product_price / 10)::BIGINT * 10 AS band_from,
        count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM catalog_history WHERE product_price IS NOT NULL)
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER same_fit AS share,
    sum(n_rows) OVER (same_fit ORDER BY band_from) / sum(n_rows) OVER same_fit AS cumulative_share
FROM bands
WINDOW same_fit AS (PARTITION BY scrapy_datetime, fit)
