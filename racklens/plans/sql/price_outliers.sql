WITH observations AS (
    SELECT DISTINCT style_id, product_id, scrapy_datetime, product_price
    FROM catalog_history
    WHERE product_price IS NOT NULL
)
SELECT *, median(product_price) OVER (PARTITION BY style_id) AS style_median,
    CASE WHEN product_price > 4 * style_median THEN 'high'
        WHEN product_price < style_median / 4 THEN 'low' END AS direction
FROM observations
QUALIFY count(*) OVER (PARTITION BY style_id) >= 5 AND direction IS NOT NULL
