-- uses: collect_rival_catalog
WITH products AS (
    SELECT scrapy_datetime, product_id, product_name, product_price AS rival_price
    FROM collect_rival_catalog WHERE product_price > 0
), words AS (
    SELECT DISTINCT is_main, name, lower(unnest(regexp_extract_all(name, '[\pL\p{Nd}]+'))) AS word
    FROM (
        SELECT true AS is_main, product_name AS name FROM catalog_history
        UNION SELECT false, product_name FROM products
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY is_main, name) AS n_words FROM words
), pairs AS (
    SELECT m.name AS main_name, r.name AS rival_name,
        count(*) / (m.n_words + r.n_words - count(*)) AS similarity
    FROM sized m JOIN sized r USING (word)
    WHERE m.is_main AND NOT r.is_main
    GROUP BY m.name, r.name, m.n_words, r.n_words
    HAVING similarity >= 0.7
), comparables AS (
    SELECT p.scrapy_datetime, p.product_id, similarity, min(c.product_price) AS price
    FROM products p
    JOIN pairs ON rival_name = p.product_name
    JOIN catalog_history c ON c.product_name = main_name AND c.scrapy_datetime = p.scrapy_datetime
    WHERE c.product_price > 0
    GROUP BY p.scrapy_datetime, p.product_id, similarity, c.product_id
    QUALIFY similarity = max(similarity) OVER (PARTITION BY p.scrapy_datetime, p.product_id)
)
SELECT scrapy_datetime, product_id, rival_price, similarity, count(price) AS n_articles,
    median(price) AS main_price, rival_price / median(price) AS price_ratio
FROM products LEFT JOIN comparables USING (scrapy_datetime, product_id)
GROUP BY scrapy_datetime, product_id, rival_price, similarity
