WITH listed AS (
    SELECT *, try_cast(product_id AS BIGINT) // 1000 AS style_id
    FROM raw_listings
    WHERE regexp_full_match(product_id, '\d{4,18}')
), first_listed AS (
    SELECT scrapy_datetime, style_id, product_category
    FROM listed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scrapy_datetime, style_id ORDER BY start_id, listing_pos
    )
)
SELECT DISTINCT h.*, product_category
FROM catalog_history h LEFT JOIN first_listed USING (scrapy_datetime, style_id)
