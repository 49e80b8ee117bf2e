WITH trimmed AS (
    SELECT color_name, fit, scrapy_datetime, lower(replace(product_price, ',', '')) AS price,
        list_transform(
            [product_id, lower(replace(brand, '__', ' ')), lower(replace(product_name, '__', ' '))],
            lambda text: regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
        ) AS texts
    FROM rival_listings
), typed AS (
    SELECT texts[1] AS product_id,
        replace(texts[2], ' ', '_') AS brand,
        replace(texts[3], ' ', '_') AS product_name,
        lower(translate(color_name, ' /', '__')) AS color_name,
        lower(replace(fit, ' ', '_')) AS fit,
        try_cast(regexp_extract(price, '\d+(\.\d+)?') AS DOUBLE) AS product_price,
        try_cast(regexp_extract(price, '\d\s*(-|–|to)\D*(\d+(\.\d+)?)', 2) AS DOUBLE) AS high_price,
        try_cast(regexp_extract(price, '\bwas\b\D*(\d+(\.\d+)?)', 1) AS DOUBLE) AS regular_price,
        scrapy_datetime
    FROM trimmed
    WHERE texts[1] <> ''
)
SELECT *
FROM typed
QUALIFY 1 = row_number() OVER (
    PARTITION BY scrapy_datetime, product_id
    ORDER BY product_price IS NULL,
        list_count([brand, product_name, color_name, fit]) + list_count([high_price, regular_price])
            DESC,
        product_price, high_price, regular_price, brand, product_name, color_name, fit
)
