-- Tables matching %_prices unioned by name with a source tag.
SELECT 'index_prices' AS source_table, "timestamp", country, name, ticker, price FROM index_prices
UNION ALL
SELECT 'commodity_prices' AS source_table, "timestamp", NULL AS country, name, ticker, price FROM commodity_prices
