-- uses: upsert_current_catalog
SELECT fit,
    row_number() OVER (
        PARTITION BY fit
        ORDER BY count(*) DESC, cotton DESC, polyester DESC, elastane DESC, elasterell DESC
    )::INT AS blend_rank,
    cotton, polyester, elastane, elasterell, count(*) AS n_articles,
    median(product_price) AS median_price
FROM upsert_current_catalog
WHERE abs(cotton + polyester + elastane + elasterell - 1) <= 0.001
GROUP BY fit, cotton, polyester, elastane, elasterell
QUALIFY blend_rank <= 5
