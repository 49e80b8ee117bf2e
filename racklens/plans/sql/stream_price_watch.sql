-- uses: article_prices
WITH series AS (
    SELECT product_id, max(scrapy_datetime) AS latest_datetime,
        list(positive_price ORDER BY snapshot_no DESC) AS prices
    FROM article_prices
    WHERE positive_price IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, latest_datetime, prices[1] AS latest_price, prices[2] AS previous_price,
    list_min(prices[2:]) AS earlier_low, coalesce(latest_price < earlier_low, false) AS is_new_low
FROM series
