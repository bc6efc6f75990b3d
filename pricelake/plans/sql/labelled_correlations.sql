-- Correlations with instrument names on both axes; unknown tickers keep their symbol.
WITH corr AS (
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
), tickers AS (
    SELECT DISTINCT type, ticker FROM analytics
), pairs AS (
    SELECT a.type, a.ticker AS ticker_a, b.ticker AS ticker_b FROM tickers a JOIN tickers b ON a.type = b.type
), common AS (
    SELECT a.type, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_common,
           CASE WHEN count(*) >= 2 AND min(a.daily_return) < max(a.daily_return)
                     AND min(b.daily_return) < max(b.daily_return)
                THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM analytics a JOIN analytics b
      ON a.type = b.type AND a."timestamp" = b."timestamp"
     AND a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
    GROUP BY a.type, a.ticker, b.ticker
)
SELECT p.type, p.ticker_a, p.ticker_b, coalesce(c.n_common, 0) AS n_common, c.correlation
FROM pairs p LEFT JOIN common c USING (type, ticker_a, ticker_b)
)
SELECT c.type, c.ticker_a, c.ticker_b, coalesce(ia.name, c.ticker_a) AS label_a,
       coalesce(ib.name, c.ticker_b) AS label_b, c.correlation
FROM corr c LEFT JOIN instruments ia ON ia.ticker = c.ticker_a LEFT JOIN instruments ib ON ib.ticker = c.ticker_b
