-- Weekdays inside each stored ticker's history without a bar.
WITH p AS (
    SELECT 'index' AS type, ticker, CAST("timestamp" AS DATE) AS day FROM index_prices
    UNION ALL SELECT 'commodity' AS type, ticker, CAST("timestamp" AS DATE) AS day FROM commodity_prices
), span AS (SELECT type, ticker, min(day) AS lo, max(day) AS hi FROM p GROUP BY type, ticker),
cal AS (
    SELECT type, ticker, CAST(d AS DATE) AS missing_day FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)
)
SELECT c.type, c.ticker, c.missing_day FROM cal c
WHERE isodow(c.missing_day) < 6
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.type = c.type AND p.ticker = c.ticker AND p.day = c.missing_day)
