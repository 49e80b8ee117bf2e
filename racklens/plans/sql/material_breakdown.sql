-- uses: outer_fabric_rows
WITH tokens AS (
    SELECT scrapy_datetime, product_id, unnest(string_split(composition, ',')) AS token
    FROM outer_fabric_rows
), named AS (
    SELECT *, lower(regexp_replace(
        translate(token, '0123456789.%', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    )) AS material
    FROM tokens
)
SELECT scrapy_datetime, material, count(DISTINCT product_id) AS n_articles,
    avg(try_cast(regexp_extract(token, '\d+(\.\d+)?') AS DOUBLE) / 100) AS mean_share
FROM named
WHERE material <> ''
GROUP BY scrapy_datetime, material
