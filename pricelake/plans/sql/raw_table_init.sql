-- Existing stored tables stay as they are.
SELECT 'index' AS type, "timestamp", country, name, ticker, price FROM index_prices
        UNION ALL SELECT 'commodity' AS type, "timestamp", NULL AS country, name, ticker, price FROM commodity_prices
