-- MD5 key of ticker and timestamp for every stored bar.
WITH p AS (
    SELECT 'index' AS type, ticker, "timestamp" FROM index_prices
    UNION ALL SELECT 'commodity' AS type, ticker, "timestamp" FROM commodity_prices
)
SELECT type, ticker, "timestamp",
       md5(coalesce(ticker, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST("timestamp" AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS price_key
FROM p
