WITH names AS (
    SELECT true AS is_main, product_name AS name FROM catalog_history
    UNION
    SELECT false, product_name FROM rival_listings
), words AS (
    SELECT DISTINCT is_main, name, lower(unnest(regexp_extract_all(name, '[\pL\p{Nd}]+'))) AS word
    FROM names
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY is_main, name) AS n_words FROM words
)
SELECT m.name AS main_name, r.name AS rival_name,
    count(*) / (m.n_words + r.n_words - count(*)) AS similarity
FROM sized m JOIN sized r USING (word)
WHERE m.is_main AND NOT r.is_main
GROUP BY m.name, r.name, m.n_words, r.n_words
HAVING similarity >= 0.7
