-- uses: outer_fabric_rows, material_shares
SELECT product_id, style_id, color_id, product_name, color_name, fit, product_price, size_number,
    size_model, named_cotton AS cotton, named_polyester AS polyester, named_elastane AS elastane,
    named_elasterell AS elasterell, sustainable, scrapy_datetime
FROM outer_fabric_rows d
JOIN material_shares s ON d.composition IS NOT DISTINCT FROM s.composition
