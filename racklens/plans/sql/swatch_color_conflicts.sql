WITH votes AS (
    SELECT scrapy_datetime, product_id, lower(translate(color_name, ' /', '__')) AS color,
        count(DISTINCT parent_id) AS n_parents
    FROM raw_swatches
    WHERE product_id IS NOT NULL AND color_name IS NOT NULL
    GROUP BY ALL
)
SELECT scrapy_datetime, product_id, list(color ORDER BY color) AS color_names,
    first(color ORDER BY n_parents DESC, color) AS usual_color, max(n_parents) AS n_usual
FROM votes
GROUP BY scrapy_datetime, product_id
HAVING count(*) > 1
