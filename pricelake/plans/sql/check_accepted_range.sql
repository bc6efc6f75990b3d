-- Stored bars whose price is not strictly positive; NULL and NaN pass.
SELECT 'index' AS type, "timestamp", ticker, price FROM index_prices WHERE price <= 0
UNION ALL
SELECT 'commodity' AS type, "timestamp", ticker, price FROM commodity_prices WHERE price <= 0
