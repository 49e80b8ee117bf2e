SELECT run_id, time_bucket(INTERVAL 15 MINUTES, fetched_at) AS window_start,
    count(DISTINCT fetch_id) AS n_fetches,
    count(DISTINCT fetch_id) FILTER (http_status = 200 AND html IS NOT NULL) AS n_usable,
    count(DISTINCT fetch_id) FILTER (http_status = 429) AS n_throttled,
    count(DISTINCT fetch_id) FILTER (http_status IS NULL) AS n_timeouts,
    n_fetches - n_usable - n_throttled - n_timeouts AS n_other_failures
FROM crawl_pages
GROUP BY run_id, window_start
