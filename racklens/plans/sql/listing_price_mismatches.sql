WITH tiles AS (
    SELECT scrapy_datetime, start_id, listing_pos, try_cast(product_id AS BIGINT) AS product_id,
        try_cast(translate(product_price, '$, ', '') AS DOUBLE) AS listing_price
    FROM raw_listings l
    WHERE regexp_full_match(l.product_id, '\d{1,18}')
        AND regexp_full_match(translate(product_price, '$, ', ''), '\d+(\.\d+)?')
)
SELECT scrapy_datetime, start_id, listing_pos, product_id, listing_price,
    min(product_price) AS page_price
FROM tiles JOIN catalog_history USING (scrapy_datetime, product_id)
GROUP BY ALL
HAVING min(abs(product_price - listing_price)) > 0.005
