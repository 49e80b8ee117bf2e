WITH latest AS (
    SELECT run_id, url, fetch_id, length(html)::INT AS html_length
    FROM crawl_pages
    WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), requested AS (
    SELECT run_id, url, count(DISTINCT fetch_id) AS n_fetches FROM crawl_pages GROUP BY run_id, url
)
SELECT run_id, url, fetch_id, html_length, n_fetches
FROM requested LEFT JOIN latest USING (run_id, url)
