-- uses: resolve_pages
WITH wanted AS (
    SELECT url, unnest((
        SELECT list(DISTINCT run_id) FROM crawl_runs SEMI JOIN crawl_pages USING (run_id)
    )) AS run_id
    FROM start_urls
)
SELECT DISTINCT run_id, url, html
FROM wanted
LEFT JOIN resolve_pages USING (run_id, url)
LEFT JOIN (SELECT fetch_id, html FROM crawl_pages) USING (fetch_id)
