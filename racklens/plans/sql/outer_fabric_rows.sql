-- uses: normalize_details
SELECT *
FROM normalize_details JOIN (SELECT DISTINCT row_no, layer_label FROM raw_details) USING (row_no)
WHERE regexp_matches(composition, '(Pocket lining|Lining|Shell|Pocket):') IS NOT TRUE
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, style_id, color_id, product_name, color_name, fit, product_price,
        scrapy_datetime
    ORDER BY (layer_label IS NULL OR layer_label = 'Shell') DESC, row_no DESC
)
