-- Last 30 days of the 7-row mean close, rescaled to 0..1 within each instrument name.
WITH analytics AS (
WITH bars AS (
    SELECT 'index' AS type, ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END AS close
    FROM index_prices
    UNION ALL
    SELECT 'commodity' AS type, ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END AS close
    FROM commodity_prices
), filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (
               PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM bars
), rets AS (
    SELECT type, ticker, "timestamp", close,
           f / nullif(lag(f) OVER (PARTITION BY type, ticker ORDER BY "timestamp"), 0) - 1 AS daily_return
    FROM filled
)
SELECT type, ticker, "timestamp", close, daily_return,
       CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS rolling_avg,
       CASE WHEN count(daily_return) OVER w7 = 7 THEN stddev_samp(daily_return) OVER w7 END AS rolling_volatility,
       (close - max(close) OVER wall) / nullif(max(close) OVER wall, 0) AS drawdown
FROM rets
WINDOW w7 AS (PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), cutoff AS (
    SELECT type, max("timestamp") - INTERVAL 30 DAY AS c FROM analytics GROUP BY type
), kept AS (
    SELECT a.type, i.name, a.ticker, a."timestamp", a.rolling_avg
    FROM analytics a JOIN cutoff c ON a.type = c.type AND a."timestamp" >= c.c
    JOIN instruments i ON i.ticker = a.ticker
)
SELECT type, name, ticker, "timestamp", rolling_avg,
       (rolling_avg - min(rolling_avg) OVER g) / nullif(max(rolling_avg) OVER g - min(rolling_avg) OVER g, 0) AS normalized
FROM kept
WINDOW g AS (PARTITION BY type, name)
