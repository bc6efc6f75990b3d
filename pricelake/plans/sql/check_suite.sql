-- Failures of the declared checks with their warning and error flags.
WITH counted(table_name, check_name, failures, error_after) AS (
    SELECT 'index_prices', 'not_null', (SELECT count(*) FROM index_prices WHERE price IS NULL AND "timestamp" >= TIMESTAMP '2025-01-01'), 10
    UNION ALL
    SELECT 'commodity_prices', 'accepted_range', (SELECT count(*) FROM commodity_prices WHERE price <= 0), 10
    UNION ALL
    SELECT 'instruments', 'unique', (SELECT count(*) FROM (
        SELECT name FROM instruments WHERE type = 'index' AND name IS NOT NULL GROUP BY name HAVING count(*) > 1)), 5
    UNION ALL
    SELECT 'quote_rows', 'unique_combination', (SELECT count(*) FROM (
        SELECT 1 FROM quote_rows WHERE close IS NOT NULL GROUP BY run_id, ticker, bar_time HAVING count(*) > 1)), 100
    UNION ALL
    SELECT 'quote_rows', 'relationships', (SELECT count(*) FROM quote_rows q WHERE close IS NOT NULL AND ticker IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM instruments i WHERE i.ticker = q.ticker)), 100
    UNION ALL
    SELECT 'fetch_runs', 'accepted_values', (SELECT count(DISTINCT http_status) FROM fetch_runs WHERE lookback = '3d' AND http_status <> 200), 2
    UNION ALL
    SELECT 'index_prices', 'recency', (SELECT count(*) FROM (SELECT max("timestamp") AS latest FROM index_prices GROUP BY ticker)
        WHERE latest < (SELECT max("timestamp") FROM index_prices) - INTERVAL 3 DAY), 5
    UNION ALL
    SELECT 'commodity_prices', 'fewer_rows', (SELECT CASE WHEN c > i THEN c - i WHEN c = i THEN 1 ELSE 0 END
        FROM (SELECT (SELECT count(*) FROM commodity_prices) AS c, (SELECT count(*) FROM index_prices) AS i)), 0
)
SELECT table_name, check_name, failures, failures > 0 AS should_warn, failures > error_after AS should_error FROM counted
