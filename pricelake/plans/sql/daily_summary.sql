-- Latest-day movers per class with Sharpe ratio, 7-row z-score and volatility percentile.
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
), scored AS (
    SELECT *,
           CASE WHEN count(daily_return) OVER w7 = 7
                THEN (daily_return - avg(daily_return) OVER w7) / nullif(stddev_samp(daily_return) OVER w7, 0) END AS z_score,
           last_value(rolling_volatility) OVER (PARTITION BY type, ticker ORDER BY "timestamp"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS v
    FROM analytics
    WINDOW w7 AS (PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), pctile AS (
    SELECT type, ticker,
           CASE WHEN any_value(v) IS NOT NULL THEN
               100.0 * (count(*) FILTER (WHERE rolling_volatility < v)
                        + (count(*) FILTER (WHERE rolling_volatility = v) + 1) / 2.0) / count(rolling_volatility)
           END AS volatility_pctile
    FROM scored GROUP BY type, ticker
), sharpe AS (
    SELECT type, ticker, avg(daily_return) / nullif(stddev_samp(daily_return), 0) AS sharpe_ratio
    FROM analytics WHERE daily_return IS NOT NULL GROUP BY type, ticker
), latest AS (
    SELECT type, max("timestamp") AS ts FROM analytics GROUP BY type
)
SELECT s.type, i.name, s.ticker, s.daily_return, sh.sharpe_ratio, s.z_score, p.volatility_pctile
FROM scored s
JOIN latest l ON s.type = l.type AND s."timestamp" = l.ts
JOIN sharpe sh ON sh.type = s.type AND sh.ticker = s.ticker
LEFT JOIN pctile p ON p.type = s.type AND p.ticker = s.ticker
LEFT JOIN instruments i ON i.ticker = s.ticker
WHERE s.daily_return IS NOT NULL AND s.z_score IS NOT NULL
ORDER BY s.daily_return DESC, s.ticker
