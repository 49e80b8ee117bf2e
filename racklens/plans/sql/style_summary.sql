WITH priced AS (
    SELECT *, min(product_price) OVER (PARTITION BY scrapy_datetime, style_id, product_id) AS price
    FROM catalog_history
), compared AS (
    SELECT *, max(price) OVER (PARTITION BY scrapy_datetime, style_id) AS top FROM priced
)
SELECT scrapy_datetime, style_id, count(DISTINCT product_id) AS n_articles,
    list_sort(list_distinct(list(color_name))) AS color_names,
    min(price) AS low_price, max(price) AS top_price,
    count(DISTINCT product_id) FILTER (price < top) AS n_reduced
FROM compared
GROUP BY scrapy_datetime, style_id
