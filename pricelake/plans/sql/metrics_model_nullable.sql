-- Legacy 20-row metrics over returns that stay NULL on the first row and next to NULL or zero prices.
WITH prices AS (
    SELECT 'index' AS type, ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM index_prices
    UNION ALL
    SELECT 'commodity' AS type, ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM commodity_prices
), returns AS (
    SELECT type, ticker, "timestamp",
           (price - lag(price) OVER w) / nullif(lag(price) OVER w, 0) AS daily_return
    FROM prices
    WINDOW w AS (PARTITION BY type, ticker ORDER BY "timestamp")
), rolled AS (
    SELECT *, avg(daily_return) OVER w20 AS rolling_avg_mo, stddev_samp(daily_return) OVER w20 AS rolling_volatility_mo
    FROM returns
    WINDOW w20 AS (PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT type, ticker, "timestamp", daily_return, rolling_avg_mo, rolling_volatility_mo,
       rolling_avg_mo / nullif(rolling_volatility_mo, 0) AS sharpe_mo,
       (daily_return - rolling_avg_mo) / nullif(rolling_volatility_mo, 0) AS z_score_mo
FROM rolled
WHERE rolling_volatility_mo IS NOT NULL
