SELECT row_number() OVER (
        PARTITION BY scrapy_datetime
        ORDER BY product_id, product_price, h.color_name, h.product_name, h.fit, style_id, color_id
    ) - 1 AS row_index,
    product_id, nullif(fit, '') AS fit, nullif(sustainable, '') AS sustainable,
    nullif(product_name, '') AS product_name, product_price, nullif(color_name, '') AS color_name,
    style_id, color_id, scrapy_datetime, nullif(size_number, '') AS size_number,
    nullif(size_model, '') AS size_model, cotton, polyester, elastane, elasterell
FROM (SELECT DISTINCT * FROM catalog_history) h
