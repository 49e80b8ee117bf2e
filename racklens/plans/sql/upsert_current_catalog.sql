SELECT *, min(scrapy_datetime) OVER (PARTITION BY product_id) AS first_seen
FROM catalog_history
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY scrapy_datetime DESC, product_price, color_name, product_name, fit, style_id, color_id
)
