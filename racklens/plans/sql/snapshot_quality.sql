WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY scrapy_datetime, product_id) AS n_versions
    FROM (SELECT DISTINCT * FROM catalog_history)
)
SELECT scrapy_datetime, count(*) AS n_rows,
    count(DISTINCT product_id) FILTER (n_versions > 1) AS n_repeated_articles,
    count(*) FILTER (product_id <> style_id::HUGEINT * 1000 + color_id) AS n_bad_ids,
    count(*) FILTER (product_price IS NULL OR product_price <= 0) AS n_bad_prices,
    count(*) FILTER (
        coalesce(product_name, '') = '' OR coalesce(color_name, '') = '' OR coalesce(fit, '') = ''
    ) AS n_missing_text,
    count(*) FILTER (abs(cotton + polyester + elastane + elasterell - 1) > 0.001) AS n_bad_shares
FROM counted
GROUP BY scrapy_datetime
