WITH RECURSIVE links AS (
    SELECT parent_id AS a, coalesce(product_id, parent_id) AS b FROM raw_swatches
    UNION
    SELECT product_id, parent_id FROM raw_swatches WHERE product_id IS NOT NULL
), reach AS (
    SELECT a AS code, a AS other FROM links
    UNION
    SELECT code, b FROM reach JOIN links ON other = a
)
SELECT code AS product_id, min(other) AS family_id, count(*) AS n_articles,
    count(DISTINCT left(other, -3)) AS n_styles
FROM reach
GROUP BY code
