SELECT 'main' AS shop, * FROM raw_listings
UNION ALL BY NAME
SELECT 'rival' AS shop, * FROM rival_listings
