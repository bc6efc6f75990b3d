-- Worst drawdown per ticker with the peak, trough and recovery times.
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
), peaks AS (
    SELECT *, max(close) OVER (PARTITION BY type, ticker ORDER BY "timestamp"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM analytics
), marked AS (
    SELECT *, last_value(CASE WHEN close = peak THEN "timestamp" END IGNORE NULLS) OVER (
               PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_ts
    FROM peaks
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY type, ticker ORDER BY drawdown, "timestamp") AS rn
    FROM marked WHERE drawdown IS NOT NULL
), trough AS (
    SELECT type, ticker, drawdown AS max_drawdown, "timestamp" AS trough_timestamp, peak_ts AS peak_timestamp, peak
    FROM ranked WHERE rn = 1
)
SELECT t.type, t.ticker, t.max_drawdown, t.peak_timestamp, t.trough_timestamp,
       (SELECT min(m."timestamp") FROM marked m
        WHERE m.type = t.type AND m.ticker = t.ticker AND m."timestamp" > t.trough_timestamp AND m.close >= t.peak) AS recovery_timestamp
FROM trough t
