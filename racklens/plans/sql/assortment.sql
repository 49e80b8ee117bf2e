SELECT scrapy_datetime, fit, color_name, count(DISTINCT product_id) AS n_articles,
    count(DISTINCT style_id) AS n_styles
FROM catalog_history
GROUP BY scrapy_datetime, fit, color_name
