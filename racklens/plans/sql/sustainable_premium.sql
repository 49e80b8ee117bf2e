SELECT scrapy_datetime, fit,
    count(*) FILTER (is_sustainable) AS n_sustainable,
    count(*) FILTER (NOT is_sustainable) AS n_other,
    median(product_price) FILTER (is_sustainable) AS sustainable_median,
    median(product_price) FILTER (NOT is_sustainable) AS other_median,
    sustainable_median / nullif(other_median, 0) AS price_ratio
FROM (SELECT DISTINCT *, coalesce(sustainable, '') <> '' AS is_sustainable FROM catalog_history)
WHERE product_price IS NOT NULL
GROUP BY scrapy_datetime, fit
