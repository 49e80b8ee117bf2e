WITH preferred AS (
    SELECT *, dense_rank() OVER (ORDER BY scrapy_datetime DESC) AS age
    FROM catalog_history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scrapy_datetime, product_id
        ORDER BY product_price, color_name, product_name, fit, style_id, color_id
    )
), paired AS (
    SELECT product_id, o.age IS NULL AS is_added, n.age IS NULL AS is_removed,
        o.product_price AS old_price, n.product_price AS new_price,
        list_sort(list_distinct([
            if(o.color_id IS DISTINCT FROM n.color_id, 'color_id', NULL),
            if(o.color_name IS DISTINCT FROM n.color_name, 'color_name', NULL),
            if(o.cotton IS DISTINCT FROM n.cotton, 'cotton', NULL),
            if(o.elastane IS DISTINCT FROM n.elastane, 'elastane', NULL),
            if(o.elasterell IS DISTINCT FROM n.elasterell, 'elasterell', NULL),
            if(o.fit IS DISTINCT FROM n.fit, 'fit', NULL),
            if(o.polyester IS DISTINCT FROM n.polyester, 'polyester', NULL),
            if(o.product_name IS DISTINCT FROM n.product_name, 'product_name', NULL),
            if(o.product_price IS DISTINCT FROM n.product_price, 'product_price', NULL),
            if(o.size_model IS DISTINCT FROM n.size_model, 'size_model', NULL),
            if(o.size_number IS DISTINCT FROM n.size_number, 'size_number', NULL),
            if(o.style_id IS DISTINCT FROM n.style_id, 'style_id', NULL),
            if(o.sustainable IS DISTINCT FROM n.sustainable, 'sustainable', NULL)
        ])) AS differences
    FROM (SELECT * FROM preferred WHERE age = 2) o
    FULL JOIN (SELECT * FROM preferred WHERE age = 1) n USING (product_id)
)
SELECT product_id,
    CASE WHEN is_added THEN 'added' WHEN is_removed THEN 'removed'
        WHEN differences = [] THEN 'same' ELSE 'changed' END AS change_type,
    old_price, new_price, if(change_type = 'changed', differences, []) AS changed_columns
FROM paired
