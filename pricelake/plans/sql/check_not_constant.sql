-- Stored tickers whose non-null prices take exactly one value.
WITH p AS (
    SELECT 'index' AS type, ticker, price FROM index_prices
    UNION ALL SELECT 'commodity' AS type, ticker, price FROM commodity_prices
)
SELECT type, ticker, min(price) AS price, count(*) AS n_rows
FROM p GROUP BY type, ticker HAVING count(DISTINCT price) = 1
