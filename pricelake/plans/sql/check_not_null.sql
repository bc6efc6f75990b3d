-- Stored index bars whose price is NULL.
SELECT "timestamp", ticker, price FROM index_prices WHERE price IS NULL
