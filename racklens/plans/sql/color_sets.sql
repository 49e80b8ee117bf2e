WITH RECURSIVE offers AS (
    SELECT *, count(DISTINCT style_id) OVER () AS n_palettes
    FROM (SELECT DISTINCT style_id, color_name FROM catalog_history WHERE color_name IS NOT NULL)
), subsets AS (
    SELECT DISTINCT style_id, []::VARCHAR[] AS color_names, n_palettes FROM offers
    UNION ALL
    SELECT *
    FROM (
        SELECT style_id, list_append(color_names, color_name) AS grown, s.n_palettes
        FROM subsets s JOIN offers USING (style_id)
        WHERE color_names = [] OR color_name > color_names[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(3, n_palettes / 100)
)
SELECT color_names, count(*) AS n_styles, count(*) / n_palettes AS support
FROM subsets
WHERE color_names <> []
GROUP BY color_names, n_palettes
