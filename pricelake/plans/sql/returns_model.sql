-- Daily returns per ticker for both asset classes; 0 without a previous price, NULL after a zero price.
WITH prices AS (
    SELECT 'index' AS type, country, ticker, "timestamp",
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM index_prices
    UNION ALL
    SELECT 'commodity' AS type, NULL AS country, ticker, "timestamp",
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM commodity_prices
), lagged AS (
    SELECT *, lag(price) OVER (PARTITION BY type, ticker ORDER BY "timestamp") AS prev_price
    FROM prices
)
SELECT type, country, ticker, "timestamp", price, prev_price,
       CASE WHEN price IS NOT NULL AND prev_price = 0 THEN NULL
            ELSE coalesce((price - prev_price) / nullif(prev_price, 0), 0) END AS daily_return
FROM lagged
