-- Histogram of returns-model daily returns in 20 buckets over [-0.1, 0.1] with under- and overflow.
WITH returns AS (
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
)
SELECT type,
       CAST(CASE WHEN daily_return IS NULL THEN NULL
                 WHEN daily_return < -0.1 THEN 0
                 WHEN daily_return >= 0.1 THEN 21
                 ELSE floor((daily_return + 0.1) / 0.01) + 1 END AS INTEGER) AS bucket,
       count(*) AS n_rows
FROM returns GROUP BY ALL
