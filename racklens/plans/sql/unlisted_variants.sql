SELECT scrapy_datetime, product_id, count(DISTINCT parent_id) AS n_parents,
    min(parent_id) AS first_parent_id
FROM raw_swatches ANTI JOIN raw_listings USING (scrapy_datetime, product_id)
WHERE product_id IS NOT NULL
GROUP BY scrapy_datetime, product_id
