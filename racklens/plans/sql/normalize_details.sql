WITH trimmed AS (
    SELECT DISTINCT row_no, color_name, fit, size, composition, sustainable, scrapy_datetime,
        list_transform(
            [product_id, style_id, color_id, lower(replace(product_name, '__', ' ')),
                replace(product_price, '$', ' ')],
            lambda text: regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
        ) AS texts
    FROM raw_details
)
SELECT row_no,
    texts[1]::BIGINT AS product_id,
    texts[2]::BIGINT AS style_id,
    texts[3]::BIGINT AS color_id,
    replace(texts[4], ' ', '_') AS product_name,
    lower(translate(color_name, ' /', '__')) AS color_name,
    lower(replace(fit, ' ', '_')) AS fit,
    CASE WHEN regexp_full_match(texts[5], '\d+(\.\d+)?') THEN texts[5]::DOUBLE END AS product_price,
    nullif(regexp_extract(size, '(\d{3})cm', 1), '') AS size_number,
    nullif(regexp_extract(size, '\d+/\d+'), '') AS size_model,
    composition,
    sustainable,
    try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') AS scrapy_datetime
FROM trimmed
WHERE regexp_full_match(texts[1] || ' ' || texts[2] || ' ' || texts[3], '\d{1,18}( \d{1,18}){2}')
    AND trimmed.scrapy_datetime
        = strftime(try_strptime(trimmed.scrapy_datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
