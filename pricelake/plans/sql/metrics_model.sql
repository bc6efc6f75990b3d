-- Rolling 20-row and 7-row return metrics over the returns model.
WITH prices AS (
    SELECT 'index' AS type, ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM index_prices
    UNION ALL
    SELECT 'commodity' AS type, ticker, "timestamp", CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM commodity_prices
), lagged AS (
    SELECT *, lag(price) OVER (PARTITION BY type, ticker ORDER BY "timestamp") AS prev_price FROM prices
), returns AS (
    SELECT type, ticker, "timestamp",
           CASE WHEN price IS NOT NULL AND prev_price = 0 THEN NULL
                ELSE coalesce((price - prev_price) / nullif(prev_price, 0), 0) END AS daily_return
    FROM lagged
), rolled AS (
    SELECT type, ticker, "timestamp", daily_return,
           avg(daily_return) OVER w20 AS rolling_avg_mo,
           avg(daily_return) OVER w7 AS weekly_avg_return,
           stddev_samp(daily_return) OVER w20 AS rolling_volatility_mo
    FROM returns
    WINDOW w20 AS (PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w7 AS (PARTITION BY type, ticker ORDER BY "timestamp" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT type, ticker, "timestamp", daily_return, rolling_avg_mo, weekly_avg_return, rolling_volatility_mo,
       CASE WHEN daily_return > 0 THEN 'up' WHEN daily_return < 0 THEN 'down' ELSE 'flat' END AS trend,
       rolling_avg_mo / nullif(rolling_volatility_mo, 0) AS sharpe_mo,
       (daily_return - rolling_avg_mo) / nullif(rolling_volatility_mo, 0) AS z_score_mo
FROM rolled
WHERE rolling_avg_mo IS NOT NULL
