-- Stored tickers whose latest bar is more than 3 days before the latest bar over both tables.
WITH p AS (
    SELECT 'index' AS type, ticker, "timestamp" FROM index_prices
    UNION ALL SELECT 'commodity' AS type, ticker, "timestamp" FROM commodity_prices
), as_of_time AS (SELECT max("timestamp") AS a FROM p)
SELECT type, ticker, max("timestamp") AS latest, any_value(a) - INTERVAL 3 DAY AS threshold
FROM p, as_of_time GROUP BY type, ticker HAVING max("timestamp") < any_value(a) - INTERVAL 3 DAY
