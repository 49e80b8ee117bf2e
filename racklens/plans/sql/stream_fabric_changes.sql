-- uses: outer_fabric_rows, material_shares
WITH fabrics AS (
    SELECT product_id, scrapy_datetime,
        arg_max([named_cotton, named_polyester, named_elastane, named_elasterell], row_no) AS shares
    FROM outer_fabric_rows JOIN material_shares USING (composition)
    WHERE coalesce(layer_label, 'Shell') = 'Shell'
        AND greatest(named_cotton, named_polyester, named_elastane, named_elasterell) > 0
    GROUP BY product_id, scrapy_datetime
), successive AS (
    SELECT *, lag(scrapy_datetime) OVER earlier AS previous_datetime,
        lag(shares) OVER earlier AS was
    FROM fabrics
    WINDOW earlier AS (PARTITION BY product_id ORDER BY scrapy_datetime)
)
SELECT product_id, scrapy_datetime, previous_datetime,
    was[1] AS old_cotton, was[2] AS old_polyester, was[3] AS old_elastane, was[4] AS old_elasterell,
    shares[1] AS new_cotton, shares[2] AS new_polyester, shares[3] AS new_elastane,
    shares[4] AS new_elasterell
FROM successive
WHERE list_max(list_transform(range(1, 5), lambda i: abs(shares[i] - was[i]))) > 0.000001
