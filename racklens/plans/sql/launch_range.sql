WITH newest AS (
    SELECT DISTINCT *
    FROM catalog_history
    WHERE scrapy_datetime = (SELECT max(scrapy_datetime) FROM catalog_history)
        AND fit IS NOT NULL AND color_name IS NOT NULL
), fits AS (
    SELECT fit, row_number() OVER (ORDER BY count(DISTINCT product_id) DESC, fit)::INT AS fit_rank
    FROM newest
    GROUP BY fit
)
SELECT fit_rank,
    row_number() OVER (
        PARTITION BY fit ORDER BY count(DISTINCT product_id) DESC, color_name
    )::INT AS color_rank,
    fit, color_name, count(DISTINCT product_id) AS n_articles,
    median(product_price) AS median_price, avg(cotton) AS cotton, avg(polyester) AS polyester,
    avg(elastane) AS elastane, avg(elasterell) AS elasterell
FROM newest JOIN fits USING (fit)
WHERE fit_rank <= 3
GROUP BY fit_rank, fit, color_name
QUALIFY color_rank <= 5
