WITH texts AS (
    SELECT composition, count(DISTINCT row_no) AS n_rows,
        string_split(coalesce(composition, ''), ',') AS parts
    FROM raw_details
    GROUP BY composition
), tokens AS (
    SELECT composition, n_rows, unnest(parts) AS token, generate_subscripts(parts, 1) AS place,
        CASE WHEN parts[2] LIKE '%Elastane%' THEN 2 ELSE 3 END AS elastane_place
    FROM texts
), numbers AS (
    SELECT *, try_cast(regexp_extract(token, '\d+') AS DOUBLE) AS whole,
        try_cast(regexp_extract(token, '\d+(\.\d+)?') AS DOUBLE) AS number
    FROM tokens
)
SELECT composition, n_rows,
    coalesce(max(whole) FILTER (place = 1), 0) / 100 AS cotton,
    coalesce(max(whole) FILTER (place = 2 AND token LIKE '%Polyester%'), 0) / 100 AS polyester,
    coalesce(max(whole) FILTER (place = elastane_place), 0) / 100 AS elastane,
    coalesce(max(whole) FILTER (place = 2 AND token LIKE '%Elasterell%'), 0) / 100 AS elasterell,
    coalesce(sum(number) FILTER (lower(token) LIKE '%cotton%'), 0) / 100 AS named_cotton,
    coalesce(sum(number) FILTER (lower(token) LIKE '%polyester%'), 0) / 100 AS named_polyester,
    coalesce(sum(number) FILTER (lower(token) LIKE '%elastane%'), 0) / 100 AS named_elastane,
    coalesce(sum(number) FILTER (lower(token) LIKE '%elasterell%'), 0) / 100 AS named_elasterell
FROM numbers
GROUP BY composition, n_rows
