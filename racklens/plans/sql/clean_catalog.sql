-- uses: normalize_details, material_shares
SELECT product_id, style_id, color_id, product_name, color_name, fit, product_price, size_number,
    size_model, cotton, polyester, elastane, elasterell, sustainable, scrapy_datetime
FROM normalize_details d
JOIN material_shares s ON d.composition IS NOT DISTINCT FROM s.composition
WHERE regexp_matches(d.composition, '(Pocket lining|Lining|Shell|Pocket):') IS NOT TRUE
QUALIFY row_no = max(row_no) OVER (
    PARTITION BY product_id, style_id, color_id, product_name, color_name, fit, product_price,
        scrapy_datetime
)
